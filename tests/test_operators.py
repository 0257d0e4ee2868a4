"""Tests that compare skew-safe operators with brute force. One hot key holds a third of the rows."""

import statistics
from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, repeat, spark_partition_id

from perigee.operators import joins
from perigee.operators.asof import join_as_of
from perigee.operators.components import connected_components
from perigee.operators.order_statistics import median_per_key, with_global_ranks
from perigee.operators.ordered import (
    OrderedGroups,
    min_before,
    nearest_after,
    nearest_before,
    sum_after,
    sum_before,
)
from perigee.operators.selection import latest_per_key, top_per_key
from perigee.runtime.session import default_settings
from tests.builders import make_df

NO_BROADCAST_OR_AQE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


def make_skewed_rows(count, seed=1):
    """Generate skewed (key, time, serial, value) rows. Most hot-key rows also share the same time."""
    rng = Random(seed)
    return [
        (
            rng.choice([0, rng.randrange(1, 200), rng.choice([None, *range(1, 9)])]),
            rng.choice([5, 5, rng.randrange(20)]),
            serial,
            rng.choice([None, rng.randrange(1000)]),
        )
        for serial in range(count)
    ]


def make_skewed_df(spark, rows):
    return make_df(spark, "key bigint, time bigint, serial bigint, value bigint", rows)


def group_by_key(rows):
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[1:3]):
        groups[row[0]].append(row)
    return groups


def collect_multiset(df):
    return Counter(map(tuple, df.collect()))


def largest_task_share(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_latest_per_key(spark):
    rows = make_skewed_rows(500)
    latest_df = latest_per_key(make_skewed_df(spark, rows), ["key"], ["time", "serial"])
    assert collect_multiset(latest_df) == Counter(
        group[-1] for group in group_by_key(rows).values()
    )


@pytest.mark.parametrize("k", [2, 1001])
def test_top_per_key(spark, k):
    rows = make_skewed_rows(4000)
    top_df = top_per_key(make_skewed_df(spark, rows), ["key"], ["time", "serial"], k)
    groups = group_by_key(rows).values()
    expected = [
        (*row, rank) for group in groups for rank, row in enumerate(group[:k], 1)
    ]
    assert collect_multiset(top_df) == Counter(expected)


@pytest.mark.parametrize("count", [20, 3000])
def test_running_aggregates_span_entire_key_group(spark, count):
    rows = make_skewed_rows(count)
    value = col("value")
    groups = OrderedGroups.of(make_skewed_df(spark, rows), ["key"], ["time", "serial"])
    agg_fns = [sum_before, sum_after, min_before, nearest_before, nearest_after]
    scanned = groups.scan(**{agg_fn.__name__: agg_fn(value) for agg_fn in agg_fns})

    expected = Counter()
    for group in group_by_key(rows).values():
        for index, row in enumerate(group):
            preceding = [other[3] for other in group[:index] if other[3] is not None]
            following = [
                other[3] for other in group[index + 1 :] if other[3] is not None
            ]
            nearest = preceding[-1] if preceding else None, (
                following[0] if following else None
            )
            expected[
                (
                    *row,
                    sum(preceding),
                    sum(following),
                    min(preceding, default=None),
                    *nearest,
                )
            ] += 1
    assert collect_multiset(scanned.rows) == expected


def test_hot_key_is_split_into_small_slices(spark):
    groups = OrderedGroups.of(
        make_skewed_df(spark, make_skewed_rows(20_000)), ["key"], ["time", "serial"]
    )
    max_slice_size = (
        groups.sliced.groupBy("key", "_slice").count().agg(F.max("count")).first()[0]
    )
    assert max_slice_size < 20_000 / 12


@pytest.mark.parametrize("forward", [False, True])
def test_join_as_of(spark, forward):
    probes = [row[:3] for row in make_skewed_rows(900, seed=2) if row[0] is not None]
    events = [row for row in make_skewed_rows(600, seed=3) if row[0] is not None]
    joined_df = join_as_of(
        make_df(spark, "key bigint, at bigint, number bigint", probes),
        make_skewed_df(spark, events),
        "key",
        ("at", "number"),
        ("time", "serial"),
        forward,
    )

    events_by_key = group_by_key(events)

    def find_match(key, probe_time):
        if forward:
            return next(
                (e[1:] for e in events_by_key[key] if e[1] >= probe_time), (None,) * 3
            )
        return next(
            (e[1:] for e in reversed(events_by_key[key]) if e[1] <= probe_time),
            (None,) * 3,
        )

    assert collect_multiset(joined_df) == Counter(
        (*probe, *find_match(*probe[:2])) for probe in probes
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_matches_builtin_join(spark, how):
    fact_df = make_skewed_df(spark, make_skewed_rows(2000))
    dim_df = make_df(
        spark, "key bigint, label bigint", [(key, -key) for key in range(0, 99, 2)]
    )
    joined_df = joins.lookup(fact_df, dim_df, ["key"], how)
    assert collect_multiset(joined_df) == collect_multiset(
        fact_df.join(dim_df, "key", how)
    )


def test_lookup_avoids_partition_skew_on_hot_key(spark):
    fact_df = spark.range(0, 30_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key"
    )
    dim_df = spark.range(30_000).selectExpr("id AS key", "id AS label")
    with default_settings(spark, NO_BROADCAST_OR_AQE_CONF):
        assert largest_task_share(fact_df.join(dim_df, "key")) > 1 / 3
        assert largest_task_share(joins.lookup(fact_df, dim_df, ["key"])) < 0.12


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_join_many_to_many_matches_builtin_join(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    unmatched_rows = [(999, 1, 1, 1)] * 500
    left_df = make_skewed_df(spark, make_skewed_rows(400) + unmatched_rows).select(
        "key", "time"
    )
    right_df = make_skewed_df(spark, make_skewed_rows(300, seed=2)).select(
        "key", "value"
    )
    joined_df = joins.join_many_to_many([left_df, right_df], "key", rows_per_block=20)
    assert collect_multiset(joined_df) == collect_multiset(
        left_df.join(right_df, "key")
    )


def test_join_many_to_many_supports_more_than_two_tables(spark):
    df = make_skewed_df(spark, make_skewed_rows(60))
    times_df, serials_df, values_df = (
        df.select("key", name) for name in ("time", "serial", "value")
    )
    joined_df = joins.join_many_to_many(
        [times_df, serials_df, values_df], "key", rows_per_block=30
    )
    assert collect_multiset(joined_df) == collect_multiset(
        times_df.join(serials_df, "key").join(values_df, "key")
    )


def test_join_many_to_many_distributes_duplicate_rows_across_partitions(spark):
    duplicates_df = make_df(spark, "key bigint, value bigint", [(1, 1)] * 400)
    joined_df = joins.join_many_to_many(
        [duplicates_df, duplicates_df.toDF("key", "b")], "key", rows_per_block=20
    )
    assert joined_df.count() == 400 * 400
    assert largest_task_share(joined_df) < 0.25


def test_filter_by_keys_does_not_broadcast_above_row_limit(spark, monkeypatch):
    df, keys_df = spark.range(10), spark.range(3)
    assert joins.filter_by_keys(df, keys_df).count() == 3
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 2)
    with default_settings(spark, NO_BROADCAST_OR_AQE_CONF):
        filtered_df = joins.filter_by_keys(df, keys_df)
        assert sorted(row.id for row in filtered_df.collect()) == [0, 1, 2]
        assert (
            "Broadcast"
            not in filtered_df._jdf.queryExecution().executedPlan().toString()
        )


@pytest.mark.parametrize(("limit", "is_broadcast"), [(100, False), (10_000, True)])
def test_size_aware_lookup_broadcasts_only_within_byte_limit(
    spark, monkeypatch, limit, is_broadcast
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", limit)
    dim_df = spark.range(3).withColumn("label", repeat(lit("x"), 500))
    with default_settings(spark, NO_BROADCAST_OR_AQE_CONF):
        joined_df = joins.size_aware_lookup(spark.range(10), dim_df, ["id"])
        assert len(joined_df.collect()) == 3
        plan = joined_df._jdf.queryExecution().executedPlan().toString()
    assert ("Broadcast" in plan) == is_broadcast


def test_global_ranks_with_skewed_values(spark):
    rng = Random(1)
    hot_values = [None, 0.0, -0.0]
    values = [
        rng.choice([*hot_values, rng.randrange(-500, 500) / 7]) for _ in range(2000)
    ]
    df = make_df(spark, "serial bigint, value double", enumerate(values))
    ranked_df = with_global_ranks(df, {"up": col("value"), "down": -col("value")})

    non_null_values = [x for x in values if x is not None]
    assert ranked_df.count() == len(values)
    for _, value, asc_rank, desc_rank in ranked_df.collect():
        if value is None:
            assert (asc_rank, desc_rank) == (None, None)
        else:
            assert asc_rank == 1 + sum(other < value for other in non_null_values)
            assert desc_rank == 1 + sum(other > value for other in non_null_values)


def test_median_per_key(spark):
    rows = [row for row in make_skewed_rows(6000) if row[3] is not None]
    counts_df = make_skewed_df(spark, rows).groupBy("key", "value").count()
    groups = group_by_key(rows).items()
    expected = {
        key: statistics.median(row[3] for row in group) for key, group in groups
    }
    assert dict(median_per_key(counts_df, ["key"], "value").collect()) == expected


def test_connected_components_ignores_self_loops(spark):
    assert (
        connected_components(make_df(spark, "a bigint, b bigint", [(1, 1)])).collect()
        == []
    )


def test_connected_components(spark):
    chain = [(node, node + 1) for node in range(-5, 70)]
    cycle = [(100 + step, 100 + (step + 1) % 9) for step in range(9)]
    star = [(300, leaf) for leaf in range(200, 300)]
    ignored_edges = [(500, 500), (501, None)]
    edges_df = make_df(
        spark, "a bigint, b bigint", [*chain, *cycle, *cycle, *star, *ignored_edges]
    )

    nodes_by_component = defaultdict(list)
    for node, component in sorted(connected_components(edges_df).collect()):
        nodes_by_component[component].append(node)

    assert list(nodes_by_component.values()) == [
        [*range(-5, 71)],
        [*range(100, 109)],
        [*range(200, 301)],
    ]
    assert all(component in nodes for component, nodes in nodes_by_component.items())


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    "n_cells", [0, 2, 1000], ids=["unfiltered", "crowded", "roomy"]
)
def test_bloom_filter_join_matches_builtin_join(spark, monkeypatch, n_cells, how):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(joins, "FILTER_CELLS", n_cells)
    fact_df = make_skewed_df(spark, make_skewed_rows(1500)).toDF(
        "key", "cell", "bits", "value"
    )
    keys = [None, *range(0, 300, 5)]
    dim_df = make_df(
        spark, "key bigint, name string", [(key, f"name {key}") for key in keys]
    )
    joined_df = joins.bloom_filter_join(fact_df, dim_df, ["key"], how)
    assert collect_multiset(joined_df) == collect_multiset(
        fact_df.join(dim_df, ["key"], how)
    )


def test_bloom_filter_join_prefilters_unmatched_rows(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(joins, "FILTER_CELLS", 125)
    monkeypatch.setattr(joins, "_join_hot_apart", lambda filtered_df, *_: filtered_df)
    fact_df = spark.range(20_000)
    dim_df = spark.range(0, 20_000, 20)
    assert (
        1000
        <= joins.bloom_filter_join(fact_df, dim_df, ["id"], "left_semi").count()
        < 2000
    )
