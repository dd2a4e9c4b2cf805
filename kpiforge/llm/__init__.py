"""Operators for preparing language-model training data: search, scoring, tokens, duplicates, filters and packing."""
