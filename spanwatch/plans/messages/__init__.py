"""Batch views of the raw message stream."""
