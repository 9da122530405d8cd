"""Preparing text corpora for language-model training: cleaning, deduplication, screening and mixing."""
