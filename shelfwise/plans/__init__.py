"""Batch jobs. Each takes a session and paths, and returns its result or a summary of what it wrote."""
