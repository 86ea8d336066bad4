"""Traffic series, labels and the feature table."""
