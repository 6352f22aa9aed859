"""Preparation of language-model training text: deduplication, filtering, scanning and encoding."""
