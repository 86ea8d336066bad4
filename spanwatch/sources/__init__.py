"""Readers that parse raw inputs (Parquet, JSON, CSV) into typed rows."""
