"""Preparing text corpora for language-model training.

Each module holds one operator on a table of documents (``doc_id``, ``text``).
Common rules: rows without a ``doc_id`` are left out; rows that repeat a
``doc_id`` count as one document, whose text is the smallest of theirs; other
columns are ignored, whatever their names; a null text has no words.
"""
