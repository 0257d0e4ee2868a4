"""Plans that produce estimates using data sketches and ML models."""

from pyspark.sql import DataFrame, SparkSession

from perigee.analytics import sketches
from perigee.models.clusters import cluster_visits
from perigee.models.diameter import impute_diameters
from perigee.models.energy import predict_energy
from perigee.models.hazard import score_hazard
from perigee.models.outliers import score_unusual_visits
from perigee.plans.trial import create_empty_warehouse
from perigee.schemas import MEASURE_TABLES
from perigee.sources.datasets import Dataset


def approx_distinct_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert daily sketches and use them to estimate the distinct object count per period."""
    summaries_table = sketches.daily_summaries_table(create_empty_warehouse(spark))
    summaries_table.upsert(
        sketches.summarise_days(Dataset(spark, data_dir).read("space_objects"))
    )
    return sketches.distinct_objects_per_period(summaries_table.read())


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly percentiles of distance, speed and size."""
    return sketches.measure_quantiles(Dataset(spark, data_dir).tables(MEASURE_TABLES))


def approx_frequent_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent objects in the feed."""
    return sketches.frequent_objects(Dataset(spark, data_dir).read("feed_entries"))


def hazard_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each object's hazard probability, including objects with a missing hazard flag."""
    return score_hazard(Dataset(spark, data_dir).read("feed_entries"))


def diameter_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute diameters for approaches that are missing one."""
    return impute_diameters(Dataset(spark, data_dir).read("feed_entries"))


def impact_energy_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict impact energy for every object, with or without a risk assessment."""
    dataset = Dataset(spark, data_dir)
    return predict_energy(dataset.read("feed_entries"), dataset.read("risk_raw"))


def approach_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group visits into six clusters by brightness, speed and distance."""
    return cluster_visits(Dataset(spark, data_dir).read("feed_entries"))


def unusual_approaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a multivariate outlier score for each visit from its measures."""
    return score_unusual_visits(Dataset(spark, data_dir).read("feed_entries"))
