"""Storage layer: Parquet tables, the SQL catalog, CSV exports and relational databases."""
