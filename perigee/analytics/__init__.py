"""Analytical queries implemented as DataFrame transformations."""
