"""Data models for the daily build, implemented as DataFrame transformations."""
