"""Builders for small test inputs. All names, URLs and API keys are fake."""

import json
from collections.abc import Iterable
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from perigee.quality.totals import union_tables
from perigee.schemas import RAW_TABLES, STORED_TABLES
from perigee.warehouse.store import Warehouse

SCHEMAS = RAW_TABLES | STORED_TABLES

DAY = date(2025, 1, 17)
NEXT_DAY = DAY + timedelta(days=1)
NOON = datetime(2025, 1, 17, 12)


def make_approach(
    time: datetime = NOON, km: float = 384400.0, speed: float = 10.0, **overrides
) -> dict:
    epoch_millis = (time - datetime(1970, 1, 1)) // timedelta(milliseconds=1)
    return {
        "close_approach_date": f"{time:%Y-%m-%d}",
        "close_approach_date_full": f"{time:%Y-%b-%d %H:%M}",
        "epoch_date_close_approach": str(epoch_millis),
        "relative_velocity": {
            "kilometers_per_second": str(speed),
            "kilometers_per_hour": str(speed * 3600),
            "miles_per_hour": str(speed * 3600 / 1.609344),
        },
        "miss_distance": {
            "astronomical": str(km / 149597870.7),
            "lunar": str(km / 384400),
            "kilometers": str(km),
            "miles": str(km / 1.609344),
        },
        "orbiting_body": "Earth",
    } | overrides


def make_entry(
    object_id, *approaches: dict | None, size_km: float = 0.2, **overrides
) -> dict:
    km_per_unit = {
        "kilometers": 1.0,
        "meters": 0.001,
        "miles": 1.609344,
        "feet": 0.0003048,
    }
    return {
        "id": str(object_id),
        "neo_reference_id": str(object_id),
        "name": f"(Rock {object_id})",
        "nasa_jpl_url": f"https://orbits.example.invalid/tools/lookup.html#/?obj={object_id}",
        "links": {
            "self": f"http://api.example.invalid/v1/rocks/{object_id}?api_key=made-up"
        },
        "absolute_magnitude_h": "22.0",
        "estimated_diameter": {
            unit: {
                "estimated_diameter_min": str(size_km / 2 / km),
                "estimated_diameter_max": str(size_km / km),
            }
            for unit, km in km_per_unit.items()
        },
        "is_potentially_hazardous_asteroid": False,
        "is_sentry_object": False,
        "close_approach_data": list(approaches or [make_approach()]),
    } | overrides


def flagged(object_id, *approaches: dict, **overrides) -> dict:
    return make_entry(object_id, *approaches, is_sentry_object=True, **overrides)


def make_delivery(
    entry_id: int, entry: dict, received_at: datetime = NOON, day: date = DAY
) -> dict:
    return {"entry_id": entry_id, "feed_date": day, "received_at": received_at} | entry


def make_feed_body(entries: Iterable[dict | None], day: date = DAY) -> str:
    return json.dumps({"near_earth_objects": {str(day): list(entries)}})


def make_feed_response(
    fetch_id: int, *entries: dict | None, day: date = DAY, **overrides
) -> dict:
    """Build a feed response. By default, `fetched_at` increases with `fetch_id`."""
    return {
        "fetch_id": fetch_id,
        "feed_date": day,
        "page_id": 0,
        "status": 200,
        "fetched_at": NOON + timedelta(seconds=fetch_id),
        "body": make_feed_body(entries, day),
    } | overrides


def make_risk_response(
    fetch_id: int, object_id: int, summary: dict | None = None, **overrides
) -> dict:
    return {
        "fetch_id": fetch_id,
        "id": object_id,
        "status": 200,
        "fetched_at": NOON + timedelta(seconds=fetch_id),
        "body": json.dumps({"summary": summary or {}}),
    } | overrides


def make_arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[name]))


def table(spark: SparkSession, name: str, *rows: dict) -> DataFrame:
    """Create a DataFrame with the named table's schema. Columns missing from a row are null."""
    return spark.createDataFrame(make_arrow_table(name, rows), SCHEMAS[name])


def make_df(spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def write_dataset(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write all eight tables as Parquet and return the directory. Omitted tables are empty."""
    data_dir.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def append_source_file(data_dir: Path, name: str, rows: Iterable[dict]) -> None:
    """Atomically add a Parquet file to a streaming source table."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    temp_path = table_dir / "_incomplete"
    pq.write_table(make_arrow_table(name, rows), temp_path)
    temp_path.rename(table_dir / f"{file_index}.parquet")


def values(df: DataFrame, *columns: str) -> list:
    """Collect a sorted list of scalars for one column, or tuples for multiple columns."""
    collected = [
        row[0] if len(row) == 1 else tuple(row) for row in df.select(*columns).collect()
    ]
    return sorted(collected)


def get_stored_ids(warehouse: Warehouse) -> dict[str, list[int]]:
    """Return the sorted IDs in each of the five warehouse tables."""
    rows = values(union_tables(warehouse.tables()), "table_name", "id")
    return {name: [row[1] for row in rows if row[0] == name] for name in STORED_TABLES}
