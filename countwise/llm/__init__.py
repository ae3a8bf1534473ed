"""Corpus preparation for language-model training: tokenising, packing, deduplication, filters and sharding."""
