"""Exact and approximate nearest-neighbour search over document vectors."""
