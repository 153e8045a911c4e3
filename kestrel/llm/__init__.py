"""Corpus preparation for language-model training: extraction, filtering, deduplication, encoding, packing."""
