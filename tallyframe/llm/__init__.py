"""Operators that prepare a text corpus for training language models.

Each takes a DataFrame of documents with an integer ``doc_id`` and a ``text`` column, and reads only the columns it
specifies. Extra columns have no effect, regardless of their names. Empty input gives empty output.
"""
