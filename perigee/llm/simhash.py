"""Near-duplicate detection with SimHash fingerprints.

Each fingerprint is split into segments and embedded as the vector of their bit counts. Flipping a
bit changes one count by one, so the Manhattan distance between vectors is a lower bound on the
Hamming distance. Vectors within distance d differ in at most d coordinates. With the coordinates
split into d + m groups, they match on at least m groups and share a cell in the grid over those
groups. The range join compares only within cells, then checks the exact Hamming distance of the
candidates that pass the bound.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import combinations, count, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    call_function,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    isnull,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
)

from perigee.llm.documents import join_results, document_key, unused_column_name
from perigee.llm.texts import map_text_batches
from perigee.operators.components import connected_components
from perigee.operators.joins import size_aware_lookup
from perigee.runtime.scratch import materialize
from perigee.runtime.session import pickle_module_by_value

pickle_module_by_value(__name__)

HASH_SEED = 42
_SHINGLES_PER_STEP = 1 << 16


def fingerprint(shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of the `text` column after lowercasing ASCII letters.

    A bit is set if it is set in the XXH64 of more than half of the shingles, counting duplicates.
    A text shorter than `shingle_words` is a single shingle; one with no words hashes to zero.
    """
    return map_text_batches(
        lambda texts: [_simhash(text, shingle_words) for text in texts], "long"
    )


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *[
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        ]
    )
    hashes = map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(HASH_SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while digests := b"".join(islice(hashes, _SHINGLES_PER_STEP)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.int32)
        n_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "big", signed=True
    )


@dataclass(frozen=True)
class GridJoin:
    """Similarity join for fingerprints within `max_distance` bits. Other fields only affect cost.

    Narrower segments and more `matched_groups` give smaller cells, though the latter needs more
    grids. Cells with over `block_rows` fingerprints are split into blocks and compared pairwise.
    """

    max_distance: int = 3
    segment_bits: int = 2
    matched_groups: int = 3
    block_rows: int = 512

    def __post_init__(self):
        if self.segment_bits not in (2, 4, 8, 16):
            raise ValueError("segment_bits must be 2, 4, 8 or 16")
        if self.max_distance + self.matched_groups > 64 // self.segment_bits:
            raise ValueError(
                "there must be a segment for each of max_distance + matched_groups"
            )

    def sized_for(self, n_fingerprints: int) -> "GridJoin":
        """Return a copy, raising `matched_groups` if that shuffles fewer rows at this size."""
        n_segments = 64 // self.segment_bits
        collision_prob = (
            math.comb(2 * self.segment_bits, self.segment_bits) / 4**self.segment_bits
        )

        def estimate_replication(n_matched: int) -> float:
            n_groups = self.max_distance + n_matched
            cell_rows = n_fingerprints * collision_prob ** (
                n_segments * n_matched / n_groups
            )
            return math.comb(n_groups, n_matched) * (1 + cell_rows / self.block_rows)

        candidates = range(self.matched_groups, n_segments - self.max_distance + 1)
        return replace(self, matched_groups=min(candidates, key=estimate_replication))

    def embed(self, fingerprint: Column) -> Column:
        """Replace each segment with the unary encoding of its bit count.

        The Manhattan distance between two vectors equals the Hamming distance of their encodings.
        """
        one = lit(1).cast("long")
        coordinates = []
        for offset in range(0, 64, self.segment_bits):
            segment = shiftrightunsigned(fingerprint, offset).bitwiseAND(
                self._segment_mask
            )
            unary = call_function("shiftleft", one, bit_count(segment)) - 1
            coordinates.append(shiftleft(unary, offset))
        return reduce(
            lambda vector, coordinate: vector.bitwiseOR(coordinate), coordinates
        )

    def links(self, fingerprints: DataFrame) -> DataFrame:
        """Return edges `a`, `b` over distinct fingerprints, with the same connectivity as all matches.

        Each task reduces the matching pairs it finds to a spanning forest.
        """
        embedded = fingerprints.select(
            "fingerprint", self.embed(col("fingerprint")).alias("at")
        )
        cells = [
            xxhash64(lit(mask), col("at").bitwiseAND(mask)) for mask in self._grids()
        ]
        cell_members = embedded.select(
            "fingerprint", explode(array(*cells)).alias("cell")
        )
        block_counts = cell_members.groupBy("cell").agg(
            ceil(F.count("*") / self.block_rows).alias("blocks")
        )
        skewed_cells = materialize(block_counts.where(col("blocks") > 1))

        n_blocks = coalesce("blocks", lit(1))
        block = pmod(xxhash64("fingerprint"), n_blocks)
        other_block = col("other")
        tile = xxhash64("cell", least(block, other_block), greatest(block, other_block))
        return (
            size_aware_lookup(cell_members, skewed_cells, ["cell"], "left")
            .withColumn("other", explode(sequence(lit(0), n_blocks - 1)))
            .where((block != other_block) | (n_blocks == 1))
            .select(tile.alias("tile"), "fingerprint")
            .repartition("tile")
            .sortWithinPartitions("tile", bit_count("fingerprint"), "fingerprint")
            .withColumn("at", self.embed(col("fingerprint")))
            .mapInArrow(
                partial(_find_tile_edges, max_distance=self.max_distance),
                "a long, b long",
            )
        )

    @property
    def _segment_mask(self) -> int:
        return (1 << self.segment_bits) - 1

    def _grids(self) -> list[int]:
        """Return a signed bitmask per grid that selects its coordinates."""
        n_groups = self.max_distance + self.matched_groups
        segments = [
            self._segment_mask << offset for offset in range(0, 64, self.segment_bits)
        ]
        groups = [sum(segments[group::n_groups]) for group in range(n_groups)]
        masks = list(map(sum, combinations(groups, self.matched_groups)))
        return np.array(masks, np.uint64).view(np.int64).tolist()


def _find_tile_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    buffered_rows = np.empty((3, 0), np.uint64)
    for batch in filter(len, batches):
        batch_rows = np.stack([column.to_numpy() for column in batch.columns]).view(
            np.uint64
        )
        rows = np.concatenate([buffered_rows, batch_rows], axis=1)
        last_tile_start = np.argmax(rows[0] == rows[0, -1])
        buffered_rows = rows[:, last_tile_start:]
        yield _spanning_edges(*rows[:, :last_tile_start], max_distance)
    yield _spanning_edges(*buffered_rows, max_distance)


def _spanning_edges(
    tiles: np.ndarray, fingerprints: np.ndarray, vectors: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Build a spanning forest of matches, scanning ahead per tile while bit counts are in range."""
    bit_counts = np.bitwise_count(vectors).astype(np.int16)
    roots = np.arange(len(tiles))
    left = np.arange(len(tiles))
    for offset in count(1):
        left = left[left + offset < len(tiles)]
        in_range = bit_counts[left + offset] - bit_counts[left] <= max_distance
        left = left[(tiles[left] == tiles[left + offset]) & in_range]
        if not len(left):
            break
        candidates = left[
            np.bitwise_count(vectors[left] ^ vectors[left + offset]) <= max_distance
        ]
        matches = candidates[
            np.bitwise_count(
                fingerprints[candidates] ^ fingerprints[candidates + offset]
            )
            <= max_distance
        ]
        roots = _union_trees(roots, matches, matches + offset)
    is_non_root = fingerprints != fingerprints[roots]
    endpoints = [
        fingerprints[is_non_root].view(np.int64),
        fingerprints[roots[is_non_root]].view(np.int64),
    ]
    return pa.record_batch(endpoints, names=["a", "b"])


def _union_trees(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union each pair of rows in a union-find forest where every row points directly to its root."""
    while (roots[left] != roots[right]).any():
        a, b = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(roots, compressed := roots[roots]):
            roots = compressed
    return roots


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, grid_join: GridJoin = GridJoin()
) -> DataFrame:
    """Return `document`, `doc_id`, `fingerprint` and `component_id` for each input row.

    `component_id` is the smallest id in the row's connected component of near-duplicates, including
    its own; it is null only if all those ids are null. Fingerprints are deduplicated before the
    join. Null and empty texts have fingerprint zero and are matched like any other text.
    """
    return _assign_components(docs, shingle_words, grid_join).drop("component")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, grid_join: GridJoin = GridJoin()
) -> DataFrame:
    """Keep exactly one unchanged row per near-duplicate group: the smallest id, nulls last.

    Among rows with the same id and text, the one with the smallest hash over all columns is kept.
    """
    doc_counts = materialize(
        _assign_components(docs, shingle_words, grid_join)
        .groupBy("component", "document")
        .count()
    )
    first = F.min(struct(isnull("document.doc_id"), "document", "count")).alias("first")
    canonical = materialize(
        doc_counts.groupBy("component")
        .agg(first)
        .select("first.document", "first.count")
    )

    # Most documents are kept, so anti-join against the smaller set of excluded keys.
    unique_keys = canonical.where(col("count") == 1)
    excluded_keys = materialize(
        doc_counts.join(unique_keys, "document", "left_anti").select("document")
    )
    unique_docs = join_results(docs, document_key(), excluded_keys, "left_anti")
    duplicate_keys = canonical.where(col("count") > 1).select("document")
    if duplicate_keys.isEmpty():
        return unique_docs
    row_column = unused_column_name(docs)
    duplicates = join_results(docs, document_key(), duplicate_keys, "left_semi")
    keyed_rows = duplicates.select(document_key(), struct("*").alias(row_column))
    min_hash_row = min_by(row_column, xxhash64(to_json(row_column))).alias(row_column)
    return unique_docs.union(
        keyed_rows.groupBy("document").agg(min_hash_row).select(f"{row_column}.*")
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, grid_join: GridJoin
) -> DataFrame:
    fingerprints = materialize(
        docs.select(document_key(), fingerprint(shingle_words).alias("fingerprint"))
    )
    vertices = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min("document.doc_id").alias("first_id")
        )
    )
    edges = grid_join.sized_for(vertices.count()).links(vertices)
    components = connected_components(edges).toDF("fingerprint", "component")

    connected = materialize(vertices.join(components, "fingerprint"))
    component_ids = materialize(
        connected.groupBy("component").agg(F.min("first_id").alias("component_id"))
    )
    labelled = size_aware_lookup(
        connected.drop("first_id"), component_ids, ["component"]
    )
    groups = vertices.join(labelled, "fingerprint", "left").select(
        "fingerprint",
        coalesce("component", "fingerprint").alias("component"),
        coalesce("component_id", "first_id").alias("component_id"),
    )
    joined = size_aware_lookup(fingerprints, materialize(groups), ["fingerprint"])
    return joined.select(
        "document", "document.doc_id", "fingerprint", "component", "component_id"
    )
