"""The warehouse: five date-partitioned tables, their raw source responses, and quarantine tables."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, to_date, trunc

from perigee.ingest.approaches import ENTRY_FIELDS
from perigee.ingest.screening import ValidationResult
from perigee.runtime.folders import Folder
from perigee.runtime.session import run_concurrently
from perigee.schemas import (
    APPROACH_SCHEMA,
    BIGINT,
    DATE,
    ENTRY_SCHEMA,
    FIRST_DAY,
    INT,
    RAW_TABLES,
    STORED_TABLES,
    TEXT,
    MAX_TEXT_LENGTHS,
    TIME,
    get_field_types,
    make_struct,
)
from perigee.sources.datasets import Tables, get_table_folder
from perigee.warehouse.keyed import KeyedTable
from perigee.warehouse.partitioned import PartitionedTable

# Written last, because a date counts as loaded once this table is up to date with the others.
COMMIT_TABLE = "space_objects"
# Flagged approaches whose object has no assessment yet.
PENDING_TABLE = "unassessed_approaches"

_FEED_RESPONSE_FIELDS = get_field_types(RAW_TABLES["feed_raw"])
_RISK_RESPONSE_FIELDS = get_field_types(RAW_TABLES["risk_raw"])
_FETCH_METADATA_FIELDS = {"attempts": INT, "received_length": INT}

_DAILY_TABLES = {
    **STORED_TABLES,
    "feed_raw": make_struct(**_FEED_RESPONSE_FIELDS, **_FETCH_METADATA_FIELDS),
    "decoded_entries": make_struct(
        fetch_id=BIGINT,
        entry_position=INT,
        feed_date=DATE,
        page_id=BIGINT,
        fetched_at=TIME,
        **get_field_types(ENTRY_SCHEMA),
    ),
    PENDING_TABLE: make_struct(
        feed_date=DATE, id=BIGINT, close_approach_date=TIME, reason=TEXT, ticket=TEXT
    ),
}

# Columns stored in each quarantine table in addition to the rejection reason.
_REJECT_TABLES = {
    "rejected_responses": _FEED_RESPONSE_FIELDS,
    "rejected_lookups": _RISK_RESPONSE_FIELDS | {"field": TEXT},
    "rejected_approaches": {
        "feed_date": DATE,
        "fetch_id": BIGINT,
        "entry_position": INT,
        "entry_id": BIGINT,
        "position": INT,
        "entry": make_struct(
            **{name: ENTRY_SCHEMA[name].dataType for name in ENTRY_FIELDS}
        ),
        "approach": APPROACH_SCHEMA,
    },
}
# Columns that identify a row's source record. Each table uses the subset present in its schema.
_LINEAGE_COLUMNS = (
    "feed_date",
    "page_id",
    "id",
    "fetch_id",
    "entry_position",
    "entry_id",
    "position",
)


@dataclass(frozen=True)
class Warehouse:
    """Tables under one root folder. In `strict` mode, a load fails instead of quarantining rows."""

    spark: SparkSession
    path: str
    strict: bool = False

    def folder(self, name: str) -> Folder:
        """Return the storage folder of the named table."""
        return get_table_folder(Folder(self.spark, self.path), name)

    def table(self, name: str) -> PartitionedTable:
        """Return the named table, partitioned by `feed_date`."""
        max_lengths = MAX_TEXT_LENGTHS if name in STORED_TABLES else {}
        return PartitionedTable(
            self.folder(name), _DAILY_TABLES[name], text_limits=max_lengths
        )

    @property
    def links(self) -> PartitionedTable:
        """Link prefixes per feed date, unpartitioned because the table is small."""
        schema = make_struct(feed_date=DATE, type=TEXT, link=TEXT)
        return PartitionedTable(self.folder("links"), schema, partition_by=())

    @property
    def risk_landing(self) -> PartitionedTable:
        """Raw risk responses, unpartitioned because they have no feed date."""
        schema = make_struct(**_RISK_RESPONSE_FIELDS, **_FETCH_METADATA_FIELDS)
        return PartitionedTable(self.folder("risk_raw"), schema, partition_by=())

    @cached_property
    def latest_lookups(self) -> KeyedTable:
        """The latest valid risk response per object, stored to avoid a full scan of `risk_raw`."""
        return KeyedTable(self.folder("latest_lookups"), RAW_TABLES["risk_raw"], ["id"])

    def quarantine(self, name: str) -> PartitionedTable:
        """Return the named quarantine table. Rejects are rare, so they are partitioned by month."""
        if name == PENDING_TABLE:
            return self.table(name)
        schema = make_struct(**_REJECT_TABLES[name], reason=TEXT, month=DATE)
        return PartitionedTable(self.folder(name), schema, partition_by=("month",))

    def tables(self, names: Iterable[str] = STORED_TABLES) -> Tables:
        """Read the named tables, returning an empty DataFrame for any that was never written."""
        read_tasks = {name: self.table(name).read for name in names}
        return dict(zip(read_tasks, run_concurrently(self.spark, read_tasks.values())))

    def append(self, tables: Tables) -> None:
        """Append rows to each table, preserving existing data."""
        self._write(tables, PartitionedTable.append)

    def overwrite(self, tables: Tables) -> None:
        """Overwrite only the date partitions present in each table's input."""
        self._write(tables, PartitionedTable.overwrite)

    def replace_days(self, feed_dates: Sequence[date], tables: Tables) -> None:
        """Idempotently replace the full contents of the given date partitions in each table."""
        self._write(tables, lambda table, df: table.replace(feed_dates, df))

    def set_aside(self, **validations: ValidationResult) -> None:
        """Permanently quarantine rejected records, deduplicating them across loads."""

        def quarantine_rejects(name: str) -> None:
            if self.strict:
                validations[name].require_clean(name)
            columns = _REJECT_TABLES[name]
            record_date = to_date(
                "feed_date" if "feed_date" in columns else "fetched_at"
            )
            month = trunc(coalesce(record_date, lit(FIRST_DAY)), "month")
            lineage_keys = [column for column in _LINEAGE_COLUMNS if column in columns]
            rejected = validations[name].rejected.withColumn("month", month)
            self.quarantine(name).append_missing(rejected, lineage_keys)

        run_concurrently(
            self.spark, [partial(quarantine_rejects, name) for name in validations]
        )

    def risk_tables(self, assessed: ValidationResult) -> Tables:
        """Route flagged approaches to `sentry_object` if assessed, otherwise to the pending table.

        The two tables are written together so that each approach is always in exactly one of them.
        """
        if self.strict:
            assessed.require_clean(PENDING_TABLE)
        return {"sentry_object": assessed.accepted, PENDING_TABLE: assessed.rejected}

    def _write(
        self, tables: Tables, write_fn: Callable[[PartitionedTable, DataFrame], None]
    ) -> None:
        write_tasks = {
            name: partial(write_fn, self.table(name), df) for name, df in tables.items()
        }
        write_commit_table = write_tasks.pop(COMMIT_TABLE, None)
        run_concurrently(self.spark, write_tasks.values())
        if write_commit_table:
            write_commit_table()
