"""Sampling and feature encoding for the impression log."""
