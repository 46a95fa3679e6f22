"""Operators that prepare a text corpus for training language models.

Each operator takes a DataFrame of documents with a ``text`` column. Those that compare documents also require an
integer ``doc_id``. All return one row per input row, treat null text as empty, and return no rows for empty input.
Output columns overwrite input columns of the same name. Nothing else in the library depends on this
subpackage.
"""
