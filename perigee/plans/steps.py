"""Plans that run a single load or report step over full tables.

Use them to find the step that produced an incorrect stored value or ranking. They are read-only
and call the same functions as the jobs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, to_date

from perigee.analytics import views
from perigee.functions import labels, parsing
from perigee.functions.links import api_prefix, page_prefix
from perigee.ingest import approaches, feed, risk
from perigee.operators.frames import union_with_source
from perigee.operators.joins import join_many_to_many
from perigee.quality.totals import union_tables
from perigee.schemas import (
    DELIVERY_KEY,
    DIAMETER_PATHS,
    ENTRY_SCHEMA,
    HAZARD_FLAG,
    PAGE_KEY,
    RISK_FIELDS,
)
from perigee.sources.datasets import Dataset


def feed_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entry count or rejection reason for each feed response."""
    validated_df = feed.validate_responses(Dataset(spark, data_dir).read("feed_raw"))
    return validated_df.select("fetch_id", *PAGE_KEY, "reason", "entry_count")


def select_feed_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries that each current response lists under its own feed date."""
    entries_df = feed.current_entries(Dataset(spark, data_dir).read("feed_raw"))
    return entries_df.select("fetch_id", "entry_position", "feed_date", "id", "name")


def skip_empty_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entry count for each non-empty feed date."""
    entries_df = feed.current_entries(Dataset(spark, data_dir).read("feed_raw"))
    return entries_df.groupBy("feed_date").agg(count("*").alias("entry_count"))


def flatten_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each delivered entry's structs into columns, leaving the approach array intact."""
    nested_paths = {"link_self": "links.self", **DIAMETER_PATHS}
    flattened_cols = [col(path).alias(name) for name, path in nested_paths.items()]
    top_level_cols = [
        name
        for name in ENTRY_SCHEMA.names
        if name not in ("links", "estimated_diameter")
    ]
    return _read_entries(spark, data_dir).select(
        "entry_id", *top_level_cols, *flattened_cols
    )


def explode_approaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each entry's approach array into flat rows, keeping the values as strings."""
    return _read_paired_approaches(spark, data_dir).select(
        *DELIVERY_KEY,
        "approach.close_approach_date_full",
        "approach.orbiting_body",
        "approach.relative_velocity.*",
        "approach.miss_distance.*",
    )


def pair_approaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each approach with the object it belongs to."""
    paired_df = _read_paired_approaches(spark, data_dir)
    return paired_df.select(
        *DELIVERY_KEY, "entry.id", "entry.name", "approach.close_approach_date"
    )


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each approach's raw measure strings under their stored column names."""
    renamed_cols = [
        col(path).alias(name) for name, path in approaches.RAW_MEASURE_PATHS.items()
    ]
    return _read_paired_approaches(spark, data_dir).select(*DELIVERY_KEY, *renamed_cols)


def cast_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entry's id as a raw string and a parsed integer."""
    parsed_id = parsing.whole_number(col("id")).alias("number")
    return _read_entries(spark, data_dir).select("entry_id", "id", parsed_id)


def clean_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entry's name with and without parentheses."""
    cleaned_name = parsing.clean_name(col("name")).alias("clean_name")
    return _read_entries(spark, data_dir).select("entry_id", "name", cleaned_name)


def parse_approach_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each approach time as a raw string and a parsed timestamp."""
    raw_time = col("approach.close_approach_date_full")
    parsed_time = parsing.approach_time(raw_time).alias("approach_time")
    return _read_paired_approaches(spark, data_dir).select(
        *DELIVERY_KEY, raw_time, parsed_time
    )


def space_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that the landed responses would add to `space_objects`."""
    return _rows_to_load(spark, data_dir, "space_objects")


def estimated_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that the landed responses would add to `estimated_size`."""
    return _rows_to_load(spark, data_dir, "estimated_size")


def relative_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that the landed responses would add to `relative_velocity`."""
    return _rows_to_load(spark, data_dir, "relative_velocity")


def miss_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that the landed responses would add to `miss_distance`."""
    return _rows_to_load(spark, data_dir, "miss_distance")


def filter_flagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delivered entries that require a risk lookup."""
    return approaches.flagged_entries(_read_entries(spark, data_dir))


def risk_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main metrics or rejection reason for each risk response."""
    decoded_df = risk.decode_lookups(Dataset(spark, data_dir).read("risk_raw"))
    return decoded_df.select("fetch_id", "id", "reason", "method", "ip", "energy")


def clean_obs_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each summary's first and last observations as raw strings and parsed dates."""
    raw_dates_df = _read_risk_summaries(spark, data_dir).select(
        "fetch_id", "summary.first_obs", "summary.last_obs"
    )
    return raw_dates_df.withColumns(
        {
            f"{name}_date": parsing.observation_date(col(name))
            for name in raw_dates_df.columns[1:]
        }
    )


def conform_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform all valid lookups to the columns and types of `sentry_object`."""
    return risk.valid_assessments(Dataset(spark, data_dir).read("risk_raw")).select(
        "id", *RISK_FIELDS
    )


def union_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the `stored` and `landed` assessments, tagged by source."""
    dataset = Dataset(spark, data_dir)
    landed_df = risk.valid_assessments(dataset.read("risk_raw"))
    combined_df = union_with_source(
        {"stored": dataset.read("sentry_object"), "landed": landed_df}, "source"
    )
    return combined_df.select("source", "id", "feed_date", "fetched_at", *RISK_FIELDS)


def page_url_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the prefix of each entry's page URL."""
    prefix = page_prefix(col("nasa_jpl_url")).alias("prefix")
    return _read_entries(spark, data_dir).select("entry_id", prefix)


def api_url_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the prefix of each entry's API URL."""
    prefix = api_prefix(col("links.self")).alias("prefix")
    return _read_entries(spark, data_dir).select("entry_id", prefix)


def union_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both link prefixes of each valid approach, tagged by type, including duplicates."""
    prefixed_df = approaches.with_link_prefixes(_read_entries(spark, data_dir))
    return approaches.unpivot_links(approaches.valid_approaches(prefixed_df))


def distinct_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct link prefixes of each type."""
    return union_links(spark, data_dir).select("type", "link").distinct()


def warehouse_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the five stored tables with their declared schemas and union all rows."""
    return union_tables(Dataset(spark, data_dir).tables())


def join_on_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the joined rows for the closest-approach ranking, with each side's feed date."""
    dataset = Dataset(spark, data_dir)
    objects_df = dataset.read("space_objects").select(
        "id", col("feed_date").alias("object_day")
    )
    distances_df = dataset.read("miss_distance").withColumnRenamed(
        "feed_date", "distance_day"
    )
    return join_many_to_many([objects_df, distances_df], "id")


def approach_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date that each stored approach is counted under, along with its feed date."""
    objects_df = Dataset(spark, data_dir).read("space_objects")
    return objects_df.select(
        "id", "feed_date", to_date("close_approach_date").alias("date")
    )


def round_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round each stored size to two decimal places."""
    sizes_df = Dataset(spark, data_dir).read("estimated_size")
    return sizes_df.withColumns(
        {name: labels.round_measure(col(name)) for name in DIAMETER_PATHS}
    )


def format_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four labels for each stored size, before the size view joins them to names."""
    return views.size_labels(Dataset(spark, data_dir).read("estimated_size"))


def danger_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored hazard flag with its label in the energy ranking."""
    label = labels.danger_label(col(HAZARD_FLAG)).alias("is_dangerous")
    return (
        Dataset(spark, data_dir).read("space_objects").select("id", HAZARD_FLAG, label)
    )


def energy_equivalent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored impact energy in megatons and Tsar Bomba equivalents."""
    bomb_equivalent = labels.bomb_equivalent(col("energy")).alias("tsar_bombs")
    return (
        Dataset(spark, data_dir)
        .read("sentry_object")
        .select("id", "energy", bomb_equivalent)
    )


def _read_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).read("feed_entries")


def _read_paired_approaches(spark: SparkSession, data_dir: str) -> DataFrame:
    paired_df = approaches.pair_approaches(_read_entries(spark, data_dir))
    return paired_df.where(col("position") != approaches.NO_APPROACH)


def _read_risk_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    lookups_df = Dataset(spark, data_dir).read("risk_raw")
    return risk.parse_summaries(lookups_df).where("summary IS NOT NULL")


def _rows_to_load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    entries_df = feed.current_entries(Dataset(spark, data_dir).read("feed_raw"))
    return approaches.split_approaches(approaches.valid_approaches(entries_df))[
        table_name
    ]
