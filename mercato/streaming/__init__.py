"""Structured Streaming jobs over landing folders that files arrive in."""
