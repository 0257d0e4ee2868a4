from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit, struct, when

from perigee.llm.mixing import (
    mix_documents,
    plan_mix,
    source_targets,
    weights_by_name,
    round_robin_weights,
)
from tests.llm.corpora import (
    ascii_words,
    collect_multiset,
    documents,
    make_edge_case_rows,
    generate_prose,
    with_conflicting_columns,
)

SOURCES_SCHEMA = "source string, source_size long, weight double"


@pytest.mark.parametrize(
    ("sources", "share", "expected"),
    [
        ([(600, 1.0), (300, 2.0)], 1.0, [300, 600]),
        ([(10, 1.0), (130, 1.0), (860, 1.0)], 1.0, [30, 390, 580]),
        ([(0, 5.0), (100, 1.0), (100, None), (100, -1.0)], 0.5, [0, 150, 0, 0]),
        ([(10, 1.0), (20, 1.0)], 9.0, [30, 60]),
        ([(0, 1.0)], 1.0, [0]),
    ],
)
def test_redistributes_excess_budget_from_capped_sources(
    spark, sources, share, expected
):
    sources_df = spark.createDataFrame(
        [(f"s{i}", *row) for i, row in enumerate(sources)], SOURCES_SCHEMA
    )
    targets = source_targets(sources_df.coalesce(1), share, max_epochs=3).collect()
    assert [row.target for row in targets] == pytest.approx(expected)


def test_round_robin_weights_follow_code_point_order_with_nulls_last(spark):
    names = [
        *sorted(["", "Z", "a", "é", "￮", "🙂", *(f"site{i}" for i in range(400))]),
        None,
    ]
    sources_df = spark.createDataFrame(
        [(name,) for name in reversed(names)], "source string"
    )
    weights = dict(round_robin_weights([1, 2, 3])(sources_df).collect())
    assert weights == {name: 1 + index % 3 for index, name in enumerate(names)}


def test_mix_approximates_source_targets_with_full_and_partial_epochs(spark):
    sources = ["hot", "hot", "hot", "a", "b", "b", None]
    rows = [(i, generate_prose(i, 10 + i % 40), sources[i % 7]) for i in range(1400)]
    rows += [(*row, "odd") for row in make_edge_case_rows()] + [
        (2000, "tiny one", "c"),
        (2001, None, "void"),
    ]
    docs = with_conflicting_columns(documents(spark, rows, ", source string"))
    weighting = round_robin_weights([1, 2, 3])
    plan_rows = plan_mix(docs, weighting).collect()

    assert len(plan_rows) == len(rows)
    by_source = defaultdict(list)
    for row in plan_rows:
        assert row.size == len(ascii_words(row.text))
        by_source[row.source].append(row)
    for source, group in by_source.items():
        target = group[0].target
        size = group[0].source_size
        assert size == sum(row.size for row in group)
        epochs = target // size if size else 0
        assert all(epochs <= row.copies <= min(epochs + 1, 3) for row in group)
        sampled_size = sum(row.size * row.copies for row in group)
        assert abs(sampled_size - target) <= max(row.size for row in group) / 2
    assert by_source["c"][0].copies == 3
    total_size = sum(row.size for row in plan_rows)
    assert sum(group[0].target for group in by_source.values()) == pytest.approx(
        total_size
    )

    mixed_df = mix_documents(docs.repartition(5), weighting)
    assert mixed_df.columns == docs.columns
    expected = Counter(
        (r.doc_id, r.text, "mine") for r in plan_rows for _ in range(r.copies)
    )
    assert collect_multiset(mixed_df.select("doc_id", "text", "size")) == expected


def test_sampling_is_weighted_by_quality(spark):
    docs = documents(
        spark, [(i, "same", "only") for i in range(6000)], ", source string"
    )

    def measure_by_id_parity():
        quality = when(col("doc_id") % 2 == 0, 0.9).otherwise(0.3)
        return struct(lit(1).alias("size"), quality.alias("quality"))

    sampled_rows = mix_documents(
        docs, weights_by_name({"only": 1.0}), share=0.1, measure=measure_by_id_parity
    ).collect()
    assert len(sampled_rows) == 600
    assert sum(row.doc_id % 2 == 0 for row in sampled_rows) / 600 == pytest.approx(
        0.74, abs=0.05
    )
