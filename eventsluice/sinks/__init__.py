"""Idempotent sinks that can be interrupted at any point and retried without duplicating rows."""
