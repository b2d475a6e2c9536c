"""Preparation of language-model training data: scoring, filtering, cleaning,
formatting, mixing and sharding of large text tables."""
