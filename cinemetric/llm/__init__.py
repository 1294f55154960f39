"""Preparing a text corpus for language-model training.

Each module holds one operator over a ``documents`` table (``doc_id``, ``text``
and any other columns): toxicity scoring, near-duplicate search, personal data,
exact deduplication, benchmark decontamination, secret scanning, language-model
scoring, packing into training sequences, sharding and quality filtering.
"""
