"""Preparing text corpora for language-model training: deduplication, quality, secrets, tokens, packing."""
