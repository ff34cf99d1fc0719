"""Structured Streaming jobs that incrementally update output tables as reviews and files arrive."""
