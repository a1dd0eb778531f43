"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library imports this package. Each module defines either one operator, which takes
and returns DataFrames, or a shared step. ``queries`` applies the operators to a folder of tables.
"""
