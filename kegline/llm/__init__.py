"""Preparation of text corpora for language-model training.

Filters, near-duplicate detection, source mixing and sequence packing over a
``documents`` table (doc_id, text, lang, source), plus exact vector search and
URL filtering over ``embeddings`` and ``pages``.
"""
