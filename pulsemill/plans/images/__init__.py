"""Image indexing, preprocessing and classification."""
