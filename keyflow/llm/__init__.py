"""Preparation of language-model training text: filters, deduplication, counts, mixing and sharding."""
