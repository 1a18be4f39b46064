"""Operators that clean, deduplicate, score and encode text corpora for language-model training."""
