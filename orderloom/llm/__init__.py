"""Operators that prepare text corpora for language-model training.

Every operator takes and returns DataFrames.  Text columns may hold nulls,
empty strings and texts of any length; each module says what it does with them.
"""
