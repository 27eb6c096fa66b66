"""Operators that turn crawled pages and documents into language-model training data.

Every module holds one operator over DataFrames; ``jobs`` binds them to a
folder of tables. Nothing else in the library imports this package.
"""
