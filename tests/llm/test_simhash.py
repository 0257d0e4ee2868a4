from collections import Counter
from itertools import combinations
from random import Random

import pytest
import xxhash
from pyspark.sql.functions import lit

from perigee.llm.simhash import GridJoin, drop_near_duplicates, near_duplicate_groups
from perigee.runtime.session import default_settings
from tests.llm.corpora import (
    ascii_lower,
    ascii_words,
    collect_multiset,
    documents,
    make_edge_case_rows,
    generate_prose,
    with_conflicting_columns,
)


def to_signed_int64(value: int) -> int:
    return (value + 2**63) % 2**64 - 2**63


def reference_simhash(text: str | None) -> int:
    words = ascii_words(ascii_lower(text))
    shingles = [
        words[i : i + 3] for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    votes = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return to_signed_int64(
        sum(1 << bit for bit in range(64) if 2 * votes[bit] > len(hashes))
    )


def find_near_duplicate_pairs(fingerprints, max_distance: int = 3) -> list[tuple]:
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def find_connected_components(fingerprints, pairs) -> dict[int, frozenset]:
    components = {value: frozenset([value]) for value in fingerprints}
    for a, b in pairs:
        if b not in components[a]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return components


@pytest.mark.parametrize(
    "search", [GridJoin(block_rows=8), GridJoin(5, 8, 1), GridJoin(0, 4, 2)]
)
def test_grid_join_components_match_brute_force(spark, search):
    rng = Random(1)
    fingerprints = {0, -1, 7, -(2**63)}
    for cluster_size in [200, *[6] * 60]:
        centre = rng.getrandbits(64)
        for _ in range(cluster_size):
            flipped_bits = rng.sample(range(64), rng.randrange(5))
            fingerprints.add(
                to_signed_int64(centre ^ sum(1 << bit for bit in flipped_bits))
            )

    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )
    with default_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}
    ):
        edges = search.links(fingerprints_df).collect()
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, search.max_distance)
    )


def test_embedding_encodes_bit_count_per_segment(spark):
    embedded = GridJoin(segment_bits=4).embed(
        lit(to_signed_int64(0xF0A8_0000_0000_00E1))
    )
    assert spark.range(1).select(embedded).first()[0] == to_signed_int64(
        0xF031_0000_0000_0071
    )


@pytest.fixture(scope="module")
def corpus():
    near_duplicates = [
        (i, f"{generate_prose(i % 5, 900)} ending number {i}") for i in range(40)
    ]
    duplicates = [(i, "Two WORDS" if i % 2 else "two\twords") for i in range(40, 80)]
    rows = near_duplicates + duplicates + make_edge_case_rows()
    fingerprints = [reference_simhash(text) for _, text in rows]
    groups = find_connected_components(
        set(fingerprints), find_near_duplicate_pairs(set(fingerprints))
    )
    assert any(len(group) > 2 for group in groups.values())
    doc_fingerprints = [
        (doc_id, value)
        for (doc_id, _), value in zip(rows, fingerprints)
        if doc_id is not None
    ]
    min_doc_ids = [
        min((i for i, v in doc_fingerprints if v in groups[value]), default=None)
        for value in fingerprints
    ]
    return rows, fingerprints, min_doc_ids


def test_groups_match_brute_force(spark, corpus):
    rows, fingerprints, min_doc_ids = corpus
    groups_df = near_duplicate_groups(
        with_conflicting_columns(documents(spark, rows))
    ).drop("document")
    assert collect_multiset(groups_df) == Counter(
        zip((doc_id for doc_id, _ in rows), fingerprints, min_doc_ids)
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark, corpus):
    rows, _, min_doc_ids = corpus
    expected_rows = {
        row for row, min_doc_id in zip(rows, min_doc_ids) if row[0] == min_doc_id
    }
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(documents(spark, rows))
    )
    assert collect_multiset(deduplicated_df) == collect_multiset(
        with_conflicting_columns(documents(spark, expected_rows))
    )


def test_matched_groups_scale_with_corpus_size():
    corpus_sizes = [0, 10**8, 2 * 10**10, 10**12]
    assert [GridJoin().sized_for(size).matched_groups for size in corpus_sizes] == [
        3,
        3,
        4,
        7,
    ]
