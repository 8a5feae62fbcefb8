"""Operators for preparing language-model training data: cleaning, deduplication, search,
tokenisation, classification, archives and packing."""
