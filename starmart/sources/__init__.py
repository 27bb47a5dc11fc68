"""Readers and writers. All readers return the declared column types and convert NaN to null."""
