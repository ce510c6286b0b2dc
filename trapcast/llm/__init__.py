"""Operators that prepare a text corpus for training language models.

Each operator takes a DataFrame of documents with a bigint ``doc_id``, a string ``text`` and any
other columns. Unless documented otherwise:

- each input row yields one output row, so duplicates are kept and empty input gives empty output;
- null text is treated as empty, null ids are preserved, and text is never truncated;
- other columns pass through, but a column with the same name as an output column is overwritten.
"""
