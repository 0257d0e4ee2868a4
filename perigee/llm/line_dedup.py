"""Deduplicate lines shared by many documents, such as menus and licence notices.

Line digests are range-partitioned and sorted by digest, document and position, so even a line found
in every document is spread over many tasks. Each task streams through its range, where the document
that retains a line sorts first. The output is a small bitmap per document; line text is never shuffled.
"""

import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain, compress, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_or,
    coalesce,
    col,
    collect_set,
    count_distinct,
    desc_nulls_last,
    equal_null,
    inline,
    lit,
    size,
    struct,
    zeroifnull,
)

from perigee.llm.documents import join_results, document_key, with_struct_fields
from perigee.llm.texts import map_text_batches, run_start_mask
from perigee.runtime.scratch import materialize
from perigee.runtime.session import pickle_module_by_value

pickle_module_by_value(__name__)

_HASHED_LINES_SCHEMA = (
    "struct<n_lines: long, lines: array<struct<digest: binary, position: int>>>"
)
_SCANNED_LINES_SCHEMA = "digest binary, doc_id long, text_hash long, position int, common boolean, dropped boolean"
_KEPT_TEXT_SCHEMA = "struct<n_lines: long, n_dropped: long, kept_text: string>"


def build_keep_bitmaps(
    docs: DataFrame, min_length: int = 40, min_documents: int = 5
) -> DataFrame:
    """Compute which lines to keep: `document`, `doc_id`, `n_lines`, `n_dropped` and `keep_bitmap`.

    The dedup key is the line trimmed of ASCII whitespace, with A-Z lowercased. A key of at least
    `min_length` code points shared by at least `min_documents` ids is kept only under the largest
    id, which retains all its occurrences. Use `iter_keep_flags` to decode a bitmap.

    Returns one row per input row. A null or empty text counts as one empty line. Rows that share an
    id count as one document, and a null id sorts lowest.
    """
    hash_expr = map_text_batches(
        partial(_hash_lines, min_length=min_length), _HASHED_LINES_SCHEMA
    )
    hashed_docs = materialize(
        docs.select(document_key(), hash_expr.alias("of")).select("document", "of.*")
    )
    lines = hashed_docs.select("document.*", inline("lines"))

    positions = collect_set("position")
    bitmaps = (
        _dropped_lines(lines, min_documents)
        .groupBy(struct("doc_id", "text_hash").alias("document"))
        .agg(
            size(positions).cast("long").alias("n_dropped"),
            positions.alias("keep_bitmap"),
        )
        .withColumn(
            "keep_bitmap", arrow_udf(_compress_bitmaps, "binary")("keep_bitmap")
        )
    )
    return join_results(hashed_docs, col("document"), materialize(bitmaps)).select(
        "document",
        "document.doc_id",
        "n_lines",
        zeroifnull("n_dropped").alias("n_dropped"),
        coalesce("keep_bitmap", lit(b"")).alias("keep_bitmap"),
    )


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Add `n_lines`, `n_dropped` and `kept_text`, the retained lines joined with newlines."""
    nonempty_bitmaps = (
        bitmaps.where(col("n_dropped") > 0).select("document", "keep_bitmap").distinct()
    )
    joined = join_results(docs, document_key(), materialize(nonempty_bitmaps))
    return with_struct_fields(
        joined, map_text_batches(_filter_lines, _KEPT_TEXT_SCHEMA, col("keep_bitmap"))
    )


def iter_keep_flags(bitmap: bytes | None) -> Iterator[int]:
    """Return an infinite iterator of per-line flags: 1 to keep the line, 0 to drop it.

    A bitmap holds the DEFLATE-compressed flags up to the last dropped line, or is empty if none.
    """
    packed = zlib.decompress(bitmap, wbits=-15) if bitmap else b""
    return chain(np.unpackbits(np.frombuffer(packed, np.uint8)).tolist(), repeat(1))


def _dropped_lines(lines: DataFrame, min_documents: int) -> DataFrame:
    sort_keys = [
        col("digest"),
        desc_nulls_last("doc_id"),
        col("text_hash"),
        col("position"),
    ]
    scanned = materialize(
        lines.select("digest", "doc_id", "text_hash", "position")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(
            partial(_scan_sorted_lines, min_documents=min_documents),
            _SCANNED_LINES_SCHEMA,
        )
    )

    unresolved = scanned.where(~col("dropped"))
    is_common = bool_or("common") | (count_distinct(struct("doc_id")) >= min_documents)
    digest_stats = unresolved.groupBy("digest").agg(
        F.max("doc_id").alias("keeper"), is_common.alias("is")
    )
    common_lines = join_results(
        unresolved, col("digest"), materialize(digest_stats.where(col("is"))), "inner"
    )
    return scanned.where("dropped").unionByName(
        common_lines.where(~equal_null("doc_id", "keeper")).select(scanned.columns)
    )


def _scan_sorted_lines(
    batches: Iterator[pa.RecordBatch], min_documents: int
) -> Iterator[pa.RecordBatch]:
    """Scan sorted lines, yielding those to drop and the few that a single batch cannot resolve.

    Only a batch's first and last digests can span other batches. For each, the unresolved lines come
    from fewer than `min_documents` documents, or from just the first one if the digest is `common`.
    """
    for batch in filter(len, batches):
        is_new_digest = _value_change_mask(batch["digest"])
        doc_rank = np.cumsum(is_new_digest | _value_change_mask(batch["doc_id"]))
        run_index = np.cumsum(is_new_digest) - 1
        first_doc_rank = doc_rank[is_new_digest]
        is_common = (np.diff(first_doc_rank, append=doc_rank[-1] + 1) >= min_documents)[
            run_index
        ]
        is_dropped = is_common & (doc_rank != first_doc_rank[run_index])
        flagged = batch.append_column("common", pa.array(is_common))
        flagged = flagged.append_column("dropped", pa.array(is_dropped))
        yield flagged.filter(
            pa.array(is_dropped | (run_index == 0) | (run_index == run_index[-1]))
        )


def _value_change_mask(values: pa.Array) -> np.ndarray:
    return run_start_mask(
        values.dictionary_encode(null_encoding="encode").indices.to_numpy()
    )


def _hash_lines(texts: list[bytes], min_length: int) -> list[tuple]:
    def hash_text_lines(text: bytes) -> tuple:
        keys = [line.strip() for line in text.lower().split(b"\n")]
        long_keys = (
            (key, position)
            for position, key in enumerate(keys)
            if len(key.decode()) >= min_length
        )
        return len(keys), [
            (xxhash.xxh3_128_digest(key), position) for key, position in long_keys
        ]

    return list(map(hash_text_lines, texts))


def _compress_bitmaps(dropped: pa.Array) -> pa.Array:
    def encode_bitmap(positions: list[int]) -> bytes:
        keep_mask = np.ones((max(positions) // 8 + 1) * 8, bool)
        keep_mask[positions] = False
        compressor = zlib.compressobj(wbits=-9, memLevel=1)
        return compressor.compress(np.packbits(keep_mask)) + compressor.flush()

    return pa.array(map(encode_bitmap, dropped.to_pylist()), pa.binary())


def _filter_lines(texts: list[bytes], bitmaps: list[bytes | None]) -> list[tuple]:
    def filter_text(text: bytes, bitmap: bytes | None) -> tuple:
        lines = text.split(b"\n")
        kept_lines = list(compress(lines, iter_keep_flags(bitmap)))
        return len(lines), len(lines) - len(kept_lines), b"\n".join(kept_lines)

    return list(map(filter_text, texts, bitmaps))
