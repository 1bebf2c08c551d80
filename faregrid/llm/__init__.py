"""Preparing text and embeddings for language-model training: cleaning, near-duplicates, mixing, packing, tokens."""
