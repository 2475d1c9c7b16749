"""Preparation of text for language-model training: cleaning, deduplication, scoring, encoding."""
