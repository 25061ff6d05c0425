"""Operators that prepare text corpora for language-model training.

Each module is one operator on DataFrames of documents or web pages; ``jobs``
applies them to stored tables with production parameters.
"""
