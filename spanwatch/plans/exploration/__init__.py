"""Data profiling and reports for the vessel log and the positions table."""
