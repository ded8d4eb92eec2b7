"""Preparing text corpora for language-model training: deduplication, search, mixing, tokens, archives."""
