"""Ingestion of historical positions, log rows and bridge events."""
