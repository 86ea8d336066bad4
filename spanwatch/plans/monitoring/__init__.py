"""Model performance monitoring based on recorded forecasts."""
