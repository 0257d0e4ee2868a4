"""Perigee: a Spark warehouse for asteroid close approaches and their impact risk."""
