"""Corpus preprocessing for language-model training: filtering, deduplication and tokenization.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Metric
operators return a new table with one row per input row; filter operators preserve the input
columns, regardless of their names. Nothing else in the library imports this package.
"""
