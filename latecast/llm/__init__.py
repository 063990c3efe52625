"""Preparing text corpora for language-model training: filter, deduplicate, scrub, mix, format and pack."""
