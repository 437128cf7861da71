"""Cleaning, scoring and packing of text corpora for language-model training."""
