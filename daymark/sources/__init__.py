"""Readers and writers for input tables, landed trade files and published tables."""
