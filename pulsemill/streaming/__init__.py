"""Structured Streaming jobs.

Each job stores its checkpoint and tables in a single state folder and resumes from it on restart.
Results do not depend on how the input is split into micro-batches, and late-arriving rows are
never dropped.
"""
