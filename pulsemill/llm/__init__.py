"""Text corpus preparation for language model training: extraction, filtering, deduplication, mixing and output.

Nothing else in the library imports this package. All of its operators share three conventions: null text is treated
as empty, text is never truncated, and an output column overwrites any input column with the same name.
"""
