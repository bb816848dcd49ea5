"""Preparing text corpora for training language models.

Each module holds one operator over Spark DataFrames; ``jobs`` applies them to
the tables of a data folder. Nothing else in the library imports this package.
"""
