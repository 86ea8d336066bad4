"""Batch jobs. Each takes a warehouse and DataFrames, and is safe to rerun."""
