"""Helpers for building SQL fragments that are stored in a catalog."""

_ESCAPES = {ord(char): f"\\u{ord(char):04x}" for char in "\\'{}"}


def quoted(text: str) -> str:
    """Return a SQL string literal, escaped against SQL parsing and brace substitution."""
    return f"'{text.translate(_ESCAPES)}'"
