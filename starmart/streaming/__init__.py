"""Structured Streaming jobs that update published tables as new files arrive."""
