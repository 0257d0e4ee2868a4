"""Native (JVM) column expressions for parsing, cleaning and formatting values."""
