"""Preparation of text corpora for language models: filtering, de-duplication, mixing, formatting."""
