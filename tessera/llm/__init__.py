"""Operators that prepare text and vector collections for training language models.

Each module holds one operator over DataFrames; ``queries`` applies them to whole tables.
Nothing else in the library imports this subpackage.
"""
