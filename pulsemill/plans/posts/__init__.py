"""Post data profiling, cleaning and comment forecasting."""
