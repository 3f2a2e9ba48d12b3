"""Training, scoring and explaining dense networks on the impression log."""
