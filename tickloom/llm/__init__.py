"""Prepare text corpora for language-model training: archive, filter, deduplicate and pack.

Nothing else in the library depends on this package.
"""
