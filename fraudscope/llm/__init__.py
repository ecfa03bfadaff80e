"""Preparation of text corpora for model training: cleaning, near-copies, leaks, archives, packing."""
