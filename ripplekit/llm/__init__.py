"""Operators for preparing language-model training text.

Each module holds one operator on DataFrames of documents or web pages, and the
job that applies it to the stored tables. Nothing else in ripplekit imports
this subpackage.
"""
