"""Schemas for the raw inputs and the five stored tables."""

from datetime import date

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Default start date for historical data.
FIRST_DAY = date(2023, 1, 1)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
TEXT = StringType()
TIME = TimestampNTZType()


def make_struct(**fields: DataType) -> StructType:
    """Build a struct of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def get_field_types(schema: StructType) -> dict[str, DataType]:
    """Return a mapping of field names to types, suitable for unpacking into `make_struct`."""
    return {field.name: field.dataType for field in schema}


# The services send both quoted and unquoted numbers, so numeric fields are first read as strings.
_DIAMETER_RANGE_SCHEMA = make_struct(
    estimated_diameter_min=TEXT, estimated_diameter_max=TEXT
)

APPROACH_SCHEMA = make_struct(
    close_approach_date=TEXT,
    close_approach_date_full=TEXT,
    epoch_date_close_approach=TEXT,
    relative_velocity=make_struct(
        kilometers_per_second=TEXT, kilometers_per_hour=TEXT, miles_per_hour=TEXT
    ),
    miss_distance=make_struct(
        astronomical=TEXT, lunar=TEXT, kilometers=TEXT, miles=TEXT
    ),
    orbiting_body=TEXT,
)

ENTRY_SCHEMA = make_struct(
    id=TEXT,
    neo_reference_id=TEXT,
    name=TEXT,
    nasa_jpl_url=TEXT,
    links=make_struct(self=TEXT),
    absolute_magnitude_h=TEXT,
    estimated_diameter=make_struct(
        kilometers=_DIAMETER_RANGE_SCHEMA,
        meters=_DIAMETER_RANGE_SCHEMA,
        miles=_DIAMETER_RANGE_SCHEMA,
        feet=_DIAMETER_RANGE_SCHEMA,
    ),
    is_potentially_hazardous_asteroid=BOOLEAN,
    is_sentry_object=BOOLEAN,
    sentry_data=TEXT,
    close_approach_data=ArrayType(APPROACH_SCHEMA),
)

HAZARD_FLAG = "is_potentially_hazardous_asteroid"
RISK_FLAG = "is_sentry_object"

# Map each stored measure column to its source field in the feed.
DIAMETER_PATHS = {
    "estimated_diameter_min_km": "estimated_diameter.kilometers.estimated_diameter_min",
    "estimated_diameter_max_km": "estimated_diameter.kilometers.estimated_diameter_max",
    "estimated_diameter_meters_min": "estimated_diameter.meters.estimated_diameter_min",
    "estimated_diameter_meters_max": "estimated_diameter.meters.estimated_diameter_max",
    "estimated_diameter_miles_min": "estimated_diameter.miles.estimated_diameter_min",
    "estimated_diameter_miles_max": "estimated_diameter.miles.estimated_diameter_max",
    "estimated_diameter_feet_min": "estimated_diameter.feet.estimated_diameter_min",
    "estimated_diameter_feet_max": "estimated_diameter.feet.estimated_diameter_max",
}
SPEED_PATHS = {
    "relative_velocity_km_per_sec": "relative_velocity.kilometers_per_second",
    "relative_velocity_km_per_hour": "relative_velocity.kilometers_per_hour",
    "relative_velocity_miles_per_hour": "relative_velocity.miles_per_hour",
}
DISTANCE_PATHS = {
    "miss_distance_astronomical": "miss_distance.astronomical",
    "miss_distance_lunar": "miss_distance.lunar",
    "miss_distance_kilometers": "miss_distance.kilometers",
    "miss_distance_miles": "miss_distance.miles",
}
MEASURES = ("absolute_magnitude", *DIAMETER_PATHS, *SPEED_PATHS, *DISTANCE_PATHS)

# Stored risk summary fields, in column order.
RISK_FIELDS = {
    "method": TEXT,
    "pdate": TIME,
    "cdate": TIME,
    "first_obs": DATE,
    "last_obs": DATE,
    "darc": DOUBLE,
    "mass": DOUBLE,
    "diameter": DOUBLE,
    "ip": DOUBLE,
    "n_imp": INT,
    "v_inf": DOUBLE,
    "ndop": INT,
    "energy": DOUBLE,
    "ndel": INT,
    "ps_cum": DOUBLE,
    "ps_max": DOUBLE,
    "ts_max": DOUBLE,
    "v_imp": DOUBLE,
    "nsat": INT,
}

# Maximum length of each stored string column, in code points.
MAX_TEXT_LENGTHS = {"name": 50, "orbiting_body": 30, "method": 10}


def _stored(**columns: DataType) -> StructType:
    return make_struct(id=BIGINT, **columns, feed_date=DATE)


STORED_TABLES = {
    "space_objects": _stored(
        name=TEXT,
        absolute_magnitude=DOUBLE,
        is_potentially_hazardous_asteroid=BOOLEAN,
        is_sentry_object=BOOLEAN,
        close_approach_date=TIME,
        orbiting_body=TEXT,
    ),
    "estimated_size": _stored(**dict.fromkeys(DIAMETER_PATHS, DOUBLE)),
    "relative_velocity": _stored(**dict.fromkeys(SPEED_PATHS, DOUBLE)),
    "miss_distance": _stored(**dict.fromkeys(DISTANCE_PATHS, DOUBLE)),
    "sentry_object": _stored(**RISK_FIELDS),
}
MEASURE_TABLES = ("estimated_size", "relative_velocity", "miss_distance")
APPROACH_TABLES = ("space_objects", *MEASURE_TABLES)

# Columns of each stored table, excluding the common `id` and `feed_date`.
VALUE_COLUMNS = {name: schema.names[1:-1] for name, schema in STORED_TABLES.items()}
APPROACH_COLUMNS = [
    column for name in APPROACH_TABLES for column in VALUE_COLUMNS[name]
]

RAW_TABLES = {
    "feed_raw": make_struct(
        fetch_id=BIGINT,
        feed_date=DATE,
        page_id=BIGINT,
        status=INT,
        fetched_at=TIME,
        body=TEXT,
    ),
    "feed_entries": make_struct(
        entry_id=BIGINT,
        feed_date=DATE,
        received_at=TIME,
        **get_field_types(ENTRY_SCHEMA)
    ),
    "risk_raw": make_struct(
        fetch_id=BIGINT, id=BIGINT, status=INT, fetched_at=TIME, body=TEXT
    ),
}

# Keys and sort orders shared across jobs.
PAGE_KEY = ("feed_date", "page_id")
VISIT_KEY = ("id", "close_approach_date")
DELIVERY_KEY = ("entry_id", "position")
FETCH_ORDER = ("fetched_at", "fetch_id")
BODY_ORDER = ("entry_position", "position")
ARRIVAL_ORDER = ("received_at", "entry_id")

# Attributes of the object itself rather than of an individual approach.
OBJECT_ATTRIBUTES = ("name", "absolute_magnitude", HAZARD_FLAG, RISK_FLAG)
