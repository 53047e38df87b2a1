"""Operators that turn a corpus of documents into training data for language models.

Except for embedding and conversation operators, each takes a DataFrame with a bigint ``doc_id`` and a string ``text``.
Operators that report on documents ignore all other columns; those that filter or edit documents pass them through
unchanged, regardless of column name.
"""
