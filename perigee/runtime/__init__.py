"""Cluster runtime utilities: shared folders, staging tables and session configuration."""
