"""Plans that run data quality checks on inputs and stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from perigee.jobs import auditing, quarantine
from perigee.plans.trial import create_empty_warehouse
from perigee.quality import drift, feed, stored
from perigee.runtime.scratch import new_output_folder
from perigee.schemas import APPROACH_TABLES, DELIVERY_KEY, MEASURE_TABLES, PAGE_KEY
from perigee.sources.datasets import Dataset


def feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine feed responses that cannot be loaded and return each rejection reason."""
    responses_df = Dataset(spark, data_dir).read("feed_raw")
    rejected_df = quarantine.quarantine_responses(
        create_empty_warehouse(spark), responses_df
    )
    return rejected_df.select("fetch_id", *PAGE_KEY, "status", "reason", "recovered")


def approach_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine approaches that violate table constraints and return each rejection reason."""
    entries_df = Dataset(spark, data_dir).read("feed_entries")
    rejected_df = quarantine.quarantine_approaches(
        create_empty_warehouse(spark), entries_df
    )
    return rejected_df.select(
        *DELIVERY_KEY, "feed_date", col("entry.id").alias("raw_id"), "reason"
    )


def risk_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid risk lookups and return each rejection reason and offending field."""
    lookups_df = Dataset(spark, data_dir).read("risk_raw")
    rejected_df = quarantine.quarantine_lookups(
        create_empty_warehouse(spark), lookups_df
    )
    return rejected_df.select("fetch_id", "id", "reason", "field")


def feed_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields present in the feed each day to detect schema drift."""
    return drift.feed_field_drift(Dataset(spark, data_dir).read("feed_raw"))


def risk_key_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the keys present in risk summaries each month."""
    return drift.risk_key_coverage(Dataset(spark, data_dir).read("risk_raw"))


def feed_revision_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the changes between successive fetches of each page."""
    return feed.revision_diff(Dataset(spark, data_dir).read("feed_raw"))


def load_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report date ranges by load status for backfill planning."""
    dataset = Dataset(spark, data_dir)
    return feed.load_calendar(dataset.read("feed_raw"), dataset.read("space_objects"))


def approach_time_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find approaches with inconsistent date and time fields."""
    return feed.time_mismatches(Dataset(spark, data_dir).read("feed_entries"))


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find objects and days that do not reconcile across the five tables."""
    return stored.load_reconciliation(Dataset(spark, data_dir).tables())


def join_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the fan-out and row loss of each join on id."""
    return stored.join_fanout(Dataset(spark, data_dir).tables())


def unit_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored measures whose values are inconsistent across units."""
    return stored.unit_conflicts(Dataset(spark, data_dir).tables(MEASURE_TABLES))


def warehouse_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for every stored column."""
    return stored.profile_tables(Dataset(spark, data_dir).tables())


def audit_store_against_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per table and day, the rows that a raw feed reload would keep, add and remove."""
    dataset = Dataset(spark, data_dir)
    findings_dir = new_output_folder(spark, "findings")
    stored_tables = dataset.tables(APPROACH_TABLES)
    return auditing.audit_against_feed(
        stored_tables, dataset.read("feed_raw"), findings_dir
    )
