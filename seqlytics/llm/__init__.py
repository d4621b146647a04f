"""Operators that prepare a text corpus for training language models.

Nothing else in the library imports this package. Operators take and return DataFrames. Row-level scoring and
transformation operators add columns to their input, overwriting existing columns of the same name.
"""
