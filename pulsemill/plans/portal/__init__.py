"""Portal page parsing, catalogue ingestion and semantic search."""
