import re

import pytest
from pyspark.sql.functions import col

from perigee.llm.substring_dedup import (
    PARAGRAPH_SEPARATOR,
    SegmentationConfig,
    remove_duplicate_substrings,
)
from tests.llm.corpora import (
    ascii_lower,
    ascii_words,
    documents,
    make_edge_case_rows,
    generate_prose,
    with_conflicting_columns,
)


def windows(text: str, size: int) -> list[tuple]:
    words = ascii_words(ascii_lower(text))
    return [tuple(words[i : i + size]) for i in range(len(words) - size + 1)]


def test_removes_duplicate_passages_and_preserves_unique_text(spark):
    passages = [generate_prose(100 + n, 50 + 15 * n) for n in range(4)]
    rows = [
        (
            i,
            f"🙂 {generate_prose(i, 20 + i)} {passages[i % 4]} {generate_prose(i + 200, 30)}",
        )
        for i in range(60)
    ]
    rows += [(i, generate_prose(i, 150)) for i in range(60, 70)]
    rows.append((70, f"{generate_prose(70, 60)} once more {generate_prose(70, 60)}"))

    seen_long_windows = set()
    seen_short_windows = set()
    for row in (
        remove_duplicate_substrings(documents(spark, rows)).orderBy("doc_id").collect()
    ):
        removed_offsets = {
            offset for start, end in row.removed_spans for offset in range(start, end)
        }
        assert row.kept_text == "".join(
            c for offset, c in enumerate(row.text) if offset not in removed_offsets
        )
        removed_word_indices = {
            i
            for i, word in enumerate(re.finditer(r"\S+", row.text))
            if word.start() in removed_offsets
        }

        duplicate_word_indices = set()
        for i, window in enumerate(windows(row.text, 32)):
            duplicate_word_indices.update(
                range(i, i + 32) if window in seen_short_windows else ()
            )
            seen_short_windows.add(window)
        assert removed_word_indices <= duplicate_word_indices
        for i, window in enumerate(windows(row.text, 50)):
            assert window not in seen_long_windows or removed_word_indices >= set(
                range(i, i + 50)
            )
            seen_long_windows.add(window)
        assert bool(removed_word_indices) == (4 <= row.doc_id < 60 or row.doc_id == 70)


def test_near_duplicate_keeps_only_changed_word(spark):
    words = generate_prose(1, 200).split()
    edit_positions = range(60, 140, 7)
    edited_rows = [
        (pos, " ".join([*words[:pos], f"né{pos}", *words[pos + 1 :]]))
        for pos in edit_positions
    ]
    deduplicated_df = remove_duplicate_substrings(
        documents(spark, [(0, " ".join(words)), *edited_rows])
    )
    expected = {0: " ".join(words)} | {pos: f" né{pos} " for pos in edit_positions}
    assert dict(deduplicated_df.select("doc_id", "kept_text").collect()) == expected


def test_deduplicates_normalised_paragraphs_by_rank(spark):
    rows = [
        (1, "é first\n\nONE two\nthree\n\nso short", 2),
        (2, "one  Two three\n \nso short", 1),
    ]
    config = SegmentationConfig(PARAGRAPH_SEPARATOR, min_words=3, passage_words=None)
    deduplicated_df = remove_duplicate_substrings(
        documents(spark, rows, ", age int"), config, rank=col("age")
    )
    assert [
        (list(map(tuple, row.removed_spans)), row.kept_text)
        for row in deduplicated_df.collect()
    ] == [
        ([(9, 22)], "é first\n\n\n\nso short"),
        ([], rows[1][1]),
    ]


def test_preserves_edge_case_rows_and_empties_exact_duplicate(spark):
    rows = [*make_edge_case_rows(), (9999, generate_prose(9011, 60))]
    deduplicated_rows = remove_duplicate_substrings(
        with_conflicting_columns(documents(spark, rows))
    ).collect()
    assert [row.kept_text for row in deduplicated_rows] == [
        text or "" for _, text in make_edge_case_rows()
    ] + [""]
    assert {row.document for row in deduplicated_rows} == {"mine"}


def test_config_rejects_min_words_above_passage_length():
    with pytest.raises(ValueError):
        SegmentationConfig(min_words=60)


def test_frequent_passage_is_kept_only_in_top_ranked_document(spark):
    rows = [(i, generate_prose(0 if i % 4 else i + 1, 40)) for i in range(800)]
    deduplicated_df = remove_duplicate_substrings(
        documents(spark, rows), rank=-col("doc_id")
    )
    unchanged_ids = sorted(
        row.doc_id for row in deduplicated_df.where("kept_text = text").collect()
    )
    assert unchanged_ids == [*range(0, 800, 4), 799]
