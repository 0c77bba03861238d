"""Preparation of text corpora for language-model training: filtering, deduplication, tokens and layout."""
