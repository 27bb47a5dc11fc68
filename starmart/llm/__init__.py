"""Prepare text for language model training: filter, deduplicate, redact, format and tokenize."""
