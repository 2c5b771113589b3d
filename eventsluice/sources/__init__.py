"""Readers for date-partitioned Avro folders and archived tables."""
