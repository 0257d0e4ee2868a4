from collections import Counter, defaultdict
from itertools import islice
from random import Random

import pytest

from perigee.llm.line_dedup import apply_bitmaps, build_keep_bitmaps, iter_keep_flags
from perigee.runtime.session import default_settings
from tests.llm.corpora import (
    ascii_lower,
    collect_multiset,
    documents,
    make_edge_case_rows,
    with_conflicting_columns,
)

BOILERPLATE_LINE = "This notice stands on every page of the site."


def brute_force(rows: list[tuple]) -> Counter:
    def normalize_line(line):
        return ascii_lower(line).strip(" \t\n\r\x0b\x0c")

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize_line(line)].add(doc_id)

    def should_keep(doc_id, key):
        return (
            len(key) < 40
            or len(doc_ids_by_line[key]) < 5
            or doc_id == max(doc_ids_by_line[key] - {None})
        )

    expected = Counter()
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [
            line for line in lines if should_keep(doc_id, normalize_line(line))
        ]
        expected[
            doc_id, len(lines), len(lines) - len(kept_lines), "\n".join(kept_lines)
        ] += 1
    return expected


@pytest.mark.parametrize("batch_rows", ["3", "10000"])
def test_line_dedup_matches_brute_force_across_batch_sizes(spark, batch_rows):
    rng = Random(1)
    shared_lines = [
        f"Shared line number {n:03}, padded to a good length" for n in range(90)
    ]
    line_pool = [
        *shared_lines,
        *[BOILERPLATE_LINE, f" \t{BOILERPLATE_LINE.upper()}\r"] * 20,
        *["é" * 39, "é" * 40, "É" * 40] * 3,
    ]
    rows = [(i, "\n".join(rng.choices([*line_pool, ""], k=6))) for i in range(120)]
    rows += [
        *make_edge_case_rows(),
        (None, BOILERPLATE_LINE),
        rows[3],
        (4, BOILERPLATE_LINE),
        (500, f"{BOILERPLATE_LINE}\n" * 9),
    ]
    docs = with_conflicting_columns(documents(spark, rows))

    with default_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}
    ):
        deduplicated_df = apply_bitmaps(docs, build_keep_bitmaps(docs))
        assert collect_multiset(
            deduplicated_df.select("doc_id", "n_lines", "n_dropped", "kept_text")
        ) == brute_force(rows)


def test_bitmaps_are_compact_and_flag_kept_lines(spark):
    rows = [
        (0, "own\n" * 20_000 + f"{BOILERPLATE_LINE}\nown"),
        *((i, BOILERPLATE_LINE) for i in range(1, 5)),
    ]
    bitmaps = {
        row.doc_id: row for row in build_keep_bitmaps(documents(spark, rows)).collect()
    }

    assert (bitmaps[0].n_lines, bitmaps[0].n_dropped) == (20_002, 1)
    assert len(bitmaps[0].keep_bitmap) < 50
    assert list(islice(iter_keep_flags(bitmaps[0].keep_bitmap), 20_002)) == [
        1
    ] * 20_000 + [0, 1]
    assert (bitmaps[4].n_dropped, bitmaps[4].keep_bitmap) == (0, b"")
