"""Operators that turn a large text corpus into training data for language models.

They read a documents table with an integer ``doc_id`` and a ``text`` column. The rest of the library does not use them.
"""
