"""Plans that produce analytics reports."""

from pyspark.sql import DataFrame, SparkSession

from perigee.analytics import objects, rankings, risk, top, trends, views, visits
from perigee.ingest.approaches import valid_approaches
from perigee.ingest.feed import current_entries
from perigee.ingest.risk import latest_assessments
from perigee.sources.datasets import Dataset


def space_objects_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and read the view of each stored approach's two links."""
    links_df = views.object_links(Dataset(spark, data_dir).read("space_objects"))
    links_df.createOrReplaceTempView(views.LINKS_VIEW)
    return spark.table(views.LINKS_VIEW)


def estimated_size_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and read the view of formatted diameter ranges."""
    dataset = Dataset(spark, data_dir)
    ranges_df = views.size_ranges(
        dataset.read("space_objects"), dataset.read("estimated_size")
    )
    ranges_df.createOrReplaceTempView(views.SIZE_RANGE_VIEW)
    return spark.table(views.SIZE_RANGE_VIEW)


def busiest_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days with the most asteroid approaches."""
    return rankings.busiest_days(Dataset(spark, data_dir).read("space_objects"))


def closest_approaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the objects with the smallest miss distance."""
    dataset = Dataset(spark, data_dir)
    return rankings.closest_approaches(
        dataset.read("space_objects"), dataset.read("miss_distance")
    )


def fastest_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the objects with the highest relative velocity."""
    dataset = Dataset(spark, data_dir)
    return rankings.fastest_objects(
        dataset.read("space_objects"), dataset.read("relative_velocity")
    )


def largest_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the objects with the largest estimated size."""
    dataset = Dataset(spark, data_dir)
    return rankings.largest_objects(
        dataset.read("space_objects"), dataset.read("estimated_size")
    )


def impact_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the objects with the highest potential impact energy."""
    dataset = Dataset(spark, data_dir)
    return rankings.impact_energy(
        dataset.read("space_objects"), dataset.read("sentry_object")
    )


def busiest_days_from_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the busiest days directly from raw response bodies."""
    return rankings.busiest_days_in_feed(Dataset(spark, data_dir).read("feed_raw"))


def top_answers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top `k` results for each of the five standard metrics in one report."""
    return top.top_k_by_metric(Dataset(spark, data_dir).tables(), k)


def top_approaches_from_feed(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Return the top `k` approaches in the raw responses by distance, speed, size and energy."""
    dataset = Dataset(spark, data_dir)
    approaches_df = valid_approaches(current_entries(dataset.read("feed_raw")))
    return top.top_approaches(
        approaches_df, latest_assessments(dataset.read("risk_raw"), "energy"), k
    )


def approach_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every visit by distance, speed and size."""
    return visits.approach_rankings(Dataset(spark, data_dir).read("feed_entries"))


def closest_per_day(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Return the `k` closest visits for each day."""
    return visits.closest_per_day(Dataset(spark, data_dir).read("feed_entries"), k)


def closest_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approaches that set a new minimum miss distance for each body."""
    return visits.find_record_breaking_approaches(
        Dataset(spark, data_dir).read("feed_entries")
    )


def monthly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate visits by month and approached body, with subtotals."""
    return visits.monthly_rollup(Dataset(spark, data_dir).read("feed_entries"))


def size_distance_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate visits by object size and miss distance."""
    return visits.size_distance_matrix(Dataset(spark, data_dir).read("feed_entries"))


def daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily time series of approaches and newly seen objects."""
    return trends.daily_trend(Dataset(spark, data_dir).read("space_objects"))


def peak_hour_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 60-minute window with the most approaches for each day."""
    return trends.peak_hour_per_day(Dataset(spark, data_dir).read("space_objects"))


def object_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version history of each object's name, magnitude and flags."""
    return objects.object_history(Dataset(spark, data_dir).read("feed_entries"))


def return_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the intervals between visits for recurring objects."""
    dataset = Dataset(spark, data_dir)
    return objects.compute_return_intervals(
        dataset.read("space_objects"), dataset.read("feed_entries")
    )


def object_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group ids that refer to the same physical object."""
    return objects.group_linked_ids(Dataset(spark, data_dir).read("feed_entries"))


def risk_refresh_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find flagged objects whose risk assessment is missing or stale."""
    dataset = Dataset(spark, data_dir)
    return risk.find_objects_to_refresh(
        dataset.read("feed_entries"), dataset.read("risk_raw")
    )


def risk_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change history of each object's risk assessments."""
    return risk.assessment_changes(Dataset(spark, data_dir).read("risk_raw"))


def risk_as_of_entry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the risk assessment as of each flagged entry's arrival time."""
    dataset = Dataset(spark, data_dir)
    return risk.risk_as_of_entry(dataset.read("feed_entries"), dataset.read("risk_raw"))


def risk_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank flagged objects by expected impact energy."""
    dataset = Dataset(spark, data_dir)
    return risk.build_watchlist(dataset.read("feed_entries"), dataset.read("risk_raw"))
