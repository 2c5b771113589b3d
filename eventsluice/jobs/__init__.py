"""Batch jobs that write DataFrames to output folders."""
