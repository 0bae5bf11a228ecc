"""Models fitted to the readings: baselines, load shapes, weather response, forecasts and faults."""
