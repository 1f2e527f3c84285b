"""Operators that turn a raw text corpus into training data for language models.

Each operator takes DataFrames and is defined in its own module. ``queries`` applies them to the
tables in a data folder. Nothing else in ``comanda`` depends on this package.
"""
