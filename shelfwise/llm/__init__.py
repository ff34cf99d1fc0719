"""Prepare a text corpus for language-model training: scanning, filtering, deduplication, counting and packing.

Operators take a DataFrame of documents with the columns ``doc_id`` and ``text``, and ``queries`` applies them to the
tables in a data directory. Unless an operator documents otherwise:

* null text is treated as empty, and texts are never truncated;
* each input row produces one output row, even with duplicates or a null ``doc_id``; empty input produces empty output;
* other columns are never read, regardless of name, and functions that return documents pass them through unchanged.
"""
