"""Operators that turn a raw corpus into training data for language models.

This package requires the ``llm`` extra and is not imported by the rest of the library. Operators
that add columns preserve every input row and overwrite existing columns with the same names.
"""
