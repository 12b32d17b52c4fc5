"""Training corpus preparation: scanning, filtering, deduplication, scoring, tokenisation and packing.

The operators take a DataFrame of documents with ``doc_id`` and ``text``. Unless documented otherwise, null text is
treated as empty, every row is a document even if its ``doc_id`` is null or duplicated, other columns are ignored and
never cause name collisions, and empty input produces empty output. When text is split, searched or tokenised,
invalid UTF-8 bytes are decoded as U+FFFD.
"""
