"""Operators that prepare text corpora for training language models.

Each module is one operator on a DataFrame of documents (or pages, or
vectors); `queries` applies them to whole tables. Nothing outside this
subpackage depends on it.
"""
