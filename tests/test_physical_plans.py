"""Tests for physical plan properties that determine how the jobs scale to large inputs."""

import re

import pytest

from perigee.ingest.approaches import valid_approaches
from perigee.plans import audits, reports, steps
from perigee.runtime.session import default_settings
from perigee.sources.datasets import Dataset
from tests.builders import DAY, NEXT_DAY, table

# The JVM does not JIT-compile methods above this size, and interpreting them is much slower.
MAX_JIT_METHOD_BYTES = 8000


@pytest.fixture
def explain(spark, capsys):
    def get_physical_plan(df, mode="simple"):
        settings = {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.maxMetadataStringLength": "9999",
        }
        with default_settings(spark, settings):
            df.explain(mode)
        return capsys.readouterr().out

    return get_physical_plan


def test_flattening_avoids_shuffles_python_udfs_and_unused_fields(
    spark, small_data, explain
):
    physical_plan = explain(
        valid_approaches(Dataset(spark, small_data).read("feed_entries")).select("id")
    )
    assert not re.search(
        "Exchange|Python|Arrow|nasa_jpl_url|sentry_data", physical_plan
    )


@pytest.mark.parametrize("plan", [reports.busiest_days_from_feed, steps.conform_risk])
def test_response_bodies_are_parsed_by_single_operator(
    spark, small_data, explain, plan
):
    operators = explain(plan(spark, small_data)).splitlines()
    assert sum("from_json" in operator for operator in operators) == 1


def test_busiest_days_from_feed_does_not_shuffle_entries(spark, small_data, explain):
    physical_plan = explain(
        reports.busiest_days_from_feed(spark, small_data), "formatted"
    )
    shuffle_inputs = re.findall(r"\) Exchange\nInput (.*)", physical_plan)
    assert shuffle_inputs and not any(
        "entries" in columns for columns in shuffle_inputs
    )


def test_busiest_days_prunes_unused_columns(spark, small_data, explain):
    physical_plan = explain(reports.busiest_days(spark, small_data))
    assert "ReadSchema: struct<close_approach_date:timestamp_ntz>" in physical_plan


@pytest.mark.parametrize("plan", [reports.closest_per_day, reports.top_answers])
def test_top_k_applies_partial_limit_before_shuffle(spark, small_data, explain, plan):
    assert re.search(r"WindowGroupLimit .* Partial", explain(plan(spark, small_data)))


@pytest.mark.parametrize("plan", [reports.approach_rankings, reports.monthly_rollup])
def test_ranks_and_medians_avoid_single_partition_and_cross_joins(
    spark, small_data, explain, plan
):
    assert not re.search(
        "SinglePartition|Cartesian|NestedLoop", explain(plan(spark, small_data))
    )


@pytest.mark.parametrize(
    "plan",
    [
        reports.closest_per_day,
        reports.estimated_size_range,
        audits.feed_revision_diff,
        steps.conform_risk,
    ],
)
def test_generated_methods_stay_under_jit_size_limit(spark, small_data, explain, plan):
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", explain(plan(spark, small_data), "codegen")
    )
    assert max(map(int, method_sizes)) < MAX_JIT_METHOD_BYTES


def test_reading_one_day_prunes_other_partitions(spark, warehouse):
    target = warehouse.table("miss_distance")
    target.append(
        table(spark, "miss_distance", {"feed_date": DAY}, {"feed_date": NEXT_DAY})
    )
    [input_file] = target.read([DAY]).inputFiles()
    assert f"feed_date={DAY}" in input_file
