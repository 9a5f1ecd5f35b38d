"""Operators that prepare documents and vectors for training language models.

Every module holds one operator: a general function from DataFrame to
DataFrame, and below it the thin query that applies the operator to a folder of
source tables.  ``documents`` are read as ``(doc_id, text, ...)``; columns that
an operator does not name are never looked at, so they may be called anything.
"""
