"""Data sources: file-based datasets and the two web services."""
