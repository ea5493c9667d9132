"""Operators that prepare text for training language models.

Each module holds one operator as functions over DataFrames; ``jobs`` applies them to the tables
of a folder. Nothing else in the library depends on this package.
"""
