"""Operators for preparing text corpora for language-model training.

Each module holds one operator (or a helper shared by several); ``jobs`` runs
them over a folder of tables.  Nothing else in the library imports this package.
"""
