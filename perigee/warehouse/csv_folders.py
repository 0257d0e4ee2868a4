"""Lossless CSV export and import for the warehouse tables.

Nulls are written as empty fields and empty strings as `""`. Quotes are escaped by doubling, and
whitespace and line breaks within values are preserved.
"""

from functools import partial

from pyspark.sql import DataFrame

from perigee.runtime.folders import Folder
from perigee.runtime.session import run_concurrently
from perigee.schemas import STORED_TABLES, TEXT, MAX_TEXT_LENGTHS
from perigee.sources.datasets import Tables

# Multiline CSV files are not splittable, so cap the number of rows per file.
ROWS_PER_FILE = 2_000_000

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# Spark maps empty fields to this sentinel, then to null. It is too long to match any stored string.
_NULL_MARKER = "?" * (max(MAX_TEXT_LENGTHS.values()) + 1)


def write_csv(tables: Tables, target: Folder) -> None:
    """Write each table as CSV to `target/<table name>`, failing if that folder already exists."""

    def write_table(name: str) -> None:
        writer = tables[name].to(STORED_TABLES[name]).write
        writer.options(**_CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE).csv(
            (target / name).path
        )

    run_concurrently(target.spark, [partial(write_table, name) for name in tables])


def read_csv(source: Folder, name: str) -> DataFrame:
    """Read a table written by `write_csv`, failing on any record that does not match its schema."""
    schema = STORED_TABLES[name]
    has_string_columns = any(field.dataType == TEXT for field in schema)
    reader = source.spark.read.schema(schema).options(
        **_CSV_OPTIONS,
        multiLine=has_string_columns,
        nullValue=_NULL_MARKER,
        mode="FAILFAST",
    )
    return reader.csv((source / name).path)
