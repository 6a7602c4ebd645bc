"""Operators that prepare text corpora for training language models.

Each operator takes a table of documents (at least ``doc_id`` and ``text``) and
returns a DataFrame. Columns that an operator doesn't use may hold anything,
nulls included. ``queries`` applies each operator to the ``documents`` table of
a folder with production parameters.
"""
