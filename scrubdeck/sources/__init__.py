"""Readers: declared-schema tables, dictionaries, rule lists and CSV lines."""
