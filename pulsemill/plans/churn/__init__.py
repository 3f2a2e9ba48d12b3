"""Churn labels, models and their explanations."""
