"""Track resampling and spatial relationships between ships and bridges."""
