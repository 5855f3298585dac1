"""Operators that prepare text corpora for training language models.

Each module holds one operator on DataFrames; ``jobs`` applies them to whole
tables. Nothing else in the library depends on this subpackage.
"""
