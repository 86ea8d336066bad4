"""Storage for job outputs: keyed tables, reports and journals in a shared directory."""
