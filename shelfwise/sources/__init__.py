"""Readers and writers for raw text files, catalogue folders, databases and exports."""
