"""The search log, the API calls that modify it, and search quality metrics."""
