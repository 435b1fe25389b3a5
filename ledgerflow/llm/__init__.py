"""Corpus preparation for language-model training: filtering, deduplication, mixing and export.

Each module holds one operator with a general interface; ``jobs`` applies them
to the corpus tables. Nothing outside this subpackage imports it.
"""
