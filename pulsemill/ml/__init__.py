"""Feature encoders, models and model explanations.

Fitted components are ``pyspark.ml`` stages, so they can be chained and saved with Spark's built-in stages.
"""
