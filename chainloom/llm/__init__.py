"""Operators that prepare a text corpus for training a language model.

The rest of the library doesn't depend on this package. Unless documented otherwise, each operator
takes documents as a DataFrame with `doc_id BIGINT` and `text STRING`, and reads no other columns.
"""
