"""Structured Streaming jobs over delivery lines as files arrive."""
