"""Shared test data, comparison helpers and reference implementations of the jobs."""
