"""Corpus preparation for language model training: scoring, filtering, deduplication and mixing.

Operators take a DataFrame of documents with the columns ``doc_id`` and ``text``. Null text is treated as empty,
and texts are never truncated. An output column overwrites an input column of the same name; other input columns
never affect the result. Nothing else in the library depends on this package.
"""
