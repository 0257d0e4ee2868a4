"""Tests for the reports and the pipeline on sample, edge-case and empty datasets."""

import zlib
from functools import partial
from hashlib import sha256

import duckdb
import pytest

import corpus_pipeline
from perigee.llm import queries
from perigee.operators import joins
from perigee.runtime.scratch import materialize
from perigee.runtime.session import default_settings, run_concurrently
from tests.llm.corpora import (
    collect_multiset,
    generate_low_quality_text,
    make_edge_case_rows,
    generate_prose,
    with_conflicting_columns,
    write_tables,
)

REPORTS = [
    queries.quality_scores,
    queries.personal_data_spans,
    queries.deduplicated_lines,
    queries.rule_verdicts,
    queries.toxicity_scores,
    queries.deduplicated_passages,
    queries.token_offsets,
    queries.near_duplicates,
    queries.source_mix,
    queries.benchmark_overlap,
]


@pytest.mark.parametrize("report", [*REPORTS, corpus_pipeline.run])
def test_empty_input_returns_no_rows(spark, tmp_path, report):
    assert report(spark, write_tables(tmp_path, [])).collect() == []


@pytest.mark.parametrize(
    "report", [queries.deduplicated_lines, queries.benchmark_overlap]
)
def test_reports_match_reference_sql(spark, medium_data, report):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{medium_data}/{table}.parquet'"
            )
        expected = connection.sql(queries.get_report_sql(report.__name__)).fetchall()
    assert sorted(map(tuple, report(spark, medium_data).collect())) == sorted(expected)


@pytest.mark.parametrize(
    ("report", "label", "folds", "fold", "least_accuracy"),
    [
        (queries.quality_scores, "quality", 4, 2, 0.97),
        (queries.toxicity_scores, "toxic", 5, 0, 0.9),
    ],
)
def test_held_out_accuracy(
    spark, medium_data, report, label, folds, fold, least_accuracy
):
    labels_df = queries.read_table(spark, medium_data, "labels")
    labels = dict(labels_df.select("doc_id", label).collect())
    rows = report(spark, medium_data).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % folds == fold) for row in rows
    )
    eval_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    n_correct = sum(row.predicted == labels[row.doc_id] for row in eval_rows)
    assert n_correct >= least_accuracy * len(eval_rows)


def test_results_are_unchanged_with_broadcast_joins_disabled(
    spark, small_data, monkeypatch
):
    def format_row(row) -> str:
        return str(
            [round(value, 6) if isinstance(value, float) else value for value in row]
        )

    def collect_report_rows(report) -> list[str]:
        return sorted(map(format_row, report(spark, small_data).collect()))

    jobs = [
        partial(collect_report_rows, report)
        for report in [*REPORTS, corpus_pipeline.run]
    ]
    expected = run_concurrently(spark, jobs)
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert run_concurrently(spark, jobs) == expected


def test_digest_includes_only_selected_pii_types(spark, tmp_path):
    # The email address and SSN are fake.
    data_dir = write_tables(tmp_path, [(1, "é a@b.org 219-09-9999")])
    digest = sha256(b"email:2:9").hexdigest()
    expected = (1, 1, 0, 0, 0, digest, "email:2:9,ssn:10:21")
    assert tuple(queries.personal_data_spans(spark, data_dir).first()) == expected


def test_each_pipeline_stage_takes_effect(spark, tmp_path):
    benchmark_text = generate_prose(777, 25)
    clean = [(i, generate_prose(i, 40 + i), "en", "abc"[i % 3]) for i in range(150)]
    low_quality = [
        (i, generate_low_quality_text(i, 90), None, "a") for i in range(150, 190)
    ]
    duplicates = [
        (200 + i, clean[i][1].lower() if i else clean[0][1], "en", None)
        for i in range(2)
    ]
    contaminated = [(300, f"{generate_prose(300, 80)} {benchmark_text}", "en", "b")]
    labels = [(i, int(i < 150), 0) for i in range(190)]
    rows = clean + low_quality + duplicates + contaminated + make_edge_case_rows()
    data_dir = write_tables(tmp_path, rows, labels, [(1, benchmark_text)])

    stage_dfs = [
        with_conflicting_columns(queries.read_table(spark, data_dir, "documents"))
    ]
    for _, apply_stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(apply_stage(spark, stage_dfs[-1], data_dir)))
    assert all(df.columns == stage_dfs[0].columns for df in stage_dfs[:-1])

    id_counts = [
        collect_multiset(df.select("doc_id").where("doc_id BETWEEN 0 AND 999"))
        for df in stage_dfs
    ]
    dropped_ids = [
        sorted(doc_id for [doc_id] in before - after)
        for before, after in zip(id_counts, id_counts[1:])
    ]
    assert dropped_ids[:3] == [list(range(150, 190)), [200, 201], [300]]
    assert max(id_counts[4].values()) > 1
    assert collect_multiset(stage_dfs[5].select("doc_id")) == collect_multiset(
        stage_dfs[4].select("doc_id")
    )
