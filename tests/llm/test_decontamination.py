import re
from collections import Counter, defaultdict
from random import Random

import pytest

from perigee.llm import decontamination
from perigee.llm.decontamination import (
    WinnowingConfig,
    drop_contaminated,
    find_contamination,
)
from tests.llm.corpora import (
    ascii_lower,
    collect_multiset,
    documents,
    make_edge_case_rows,
    generate_prose,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id long, text string"


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def brute_force(rows: list[tuple], items: list[tuple]) -> Counter:
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = tokenize_words(text)
        for i in range(max(len(words) - 9, min(len(words), 1))):
            item_ids_by_ngram[tuple(words[i : i + 10])].add(
                "" if item_id is None else str(item_id)
            )

    expected = Counter()
    for doc_id, text in rows:
        words = tokenize_words(text)
        hit_positions = set()
        matched_item_ids = set()
        for size in set(map(len, item_ids_by_ngram)):
            for i in range(len(words) - size + 1):
                if item_ids := item_ids_by_ngram.get(tuple(words[i : i + size])):
                    hit_positions.update(range(i, i + size))
                    matched_item_ids |= item_ids
        expected[
            doc_id,
            len(words),
            len(hit_positions),
            tuple(sorted(hit_positions)),
            tuple(sorted(matched_item_ids)),
        ] += 1
    return expected


@pytest.mark.parametrize(("gram_words", "filter_bytes"), [(6, 1 << 20), (2, 8)])
def test_contamination_matches_brute_force_across_filter_configs(
    spark, monkeypatch, gram_words, filter_bytes
):
    monkeypatch.setattr(decontamination, "MAX_FILTER_BYTES", filter_bytes)
    rng = Random(1)

    def random_text(n_words: int) -> str:
        return "".join(rng.choices(["a ", "A, ", "é_", "é\n"], k=n_words))

    items = [
        (2, random_text(30)),
        (10, random_text(12)),
        (11, random_text(8)),
        (None, random_text(7)),
        (12, "a " * 15),
    ]
    items += [items[0], (3, items[0][1]), (13, "WORD!"), (14, None), (15, "?!")]
    items += [(16, generate_prose(9008, 25))]
    rows = (
        [(i, random_text(i)) for i in range(90)]
        + make_edge_case_rows()
        + [(100, "A " * 40)]
    )
    docs = with_conflicting_columns(documents(spark, rows))
    benchmark = spark.createDataFrame(items, ITEMS_SCHEMA)

    actual = Counter()
    for row in find_contamination(
        docs, benchmark, WinnowingConfig(10, gram_words)
    ).collect():
        hit_positions = tuple(
            pos for start, end in row.hit_spans for pos in range(start, end)
        )
        actual[
            row.doc_id, row.n_words, row.n_hit, hit_positions, tuple(row["items"])
        ] += 1
    assert actual == brute_force(rows, items)


def test_drops_only_documents_matching_a_full_window(spark):
    item_words = generate_prose(1, 30).split()
    clean = [
        *make_edge_case_rows(),
        (1, " ".join(item_words[:9])),
        (2, " ".join(item_words[9:18])),
    ]
    contaminated = [
        (i, f"{generate_prose(i, 20)} {' '.join(item_words[4:14]).lower()}")
        for i in (9009, 77)
    ]
    docs = with_conflicting_columns(
        documents(spark, clean + contaminated + [(None, " ".join(item_words))])
    )
    decontaminated_df = drop_contaminated(
        docs, spark.createDataFrame([(1, " ".join(item_words))], ITEMS_SCHEMA)
    )
    assert collect_multiset(decontaminated_df) == collect_multiset(
        with_conflicting_columns(documents(spark, clean))
    )


def test_common_prefix_matches_only_with_item_specific_words(spark):
    common_prefix = "which one of the following statements is true about"
    items = [(i, f"{common_prefix} topic{i}") for i in range(2000)]
    rows = [(i, f"so {common_prefix} topic{i}") for i in range(1990, 4000)]
    report = find_contamination(
        documents(spark, rows), spark.createDataFrame(items, ITEMS_SCHEMA)
    )
    hits_by_doc = {
        row.doc_id: (row.n_hit, row["items"])
        for row in report.where("n_hit > 0").collect()
    }
    assert hits_by_doc == {i: (10, [str(i)]) for i in range(1990, 2000)}
