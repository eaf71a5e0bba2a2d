"""Preparing text for language-model training: deduplication, scoring, mixing and token files.

Nothing else in the library imports this package.
"""
