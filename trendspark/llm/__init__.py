"""Operators that prepare a text corpus for training language models.

Documents are DataFrames with an integer ``doc_id`` and a string ``text``. Nothing else in the library depends on
this subpackage.
"""
