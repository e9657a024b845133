"""Structured Streaming jobs that incrementally update stored tables as source files arrive."""
