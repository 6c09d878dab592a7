"""Readers and writers for declared schemas, raw files, lookup lists and stored tables."""
