"""Skew-aware equi-joins that spread hot keys across tasks.

These joins scan their join keys more than once, so their inputs should be cheap to re-read, such as
stored or materialized tables.
"""

import math
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bool_or,
    broadcast,
    call_function,
    ceil,
    col,
    count_if,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    shiftright,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    NumericType,
    StructType,
    TimestampNTZType,
)

from perigee.functions.sql import quoted
from perigee.operators.frames import union_with_source
from perigee.operators.skew import build_hot_key_predicate, get_shuffle_partitions
from perigee.runtime.scratch import materialize

# Maximum number of rows to broadcast. For keys and counters, this is tens of megabytes.
BROADCAST_ROWS = 1_000_000
# Maximum broadcast size for rows with variable-width columns, measured as JSON.
BROADCAST_BYTES = 32 << 20
# Maximum number of 64-bit cells in a Bloom filter. Too many keys per cell make it unselective.
FILTER_CELLS = 1_000_000
MAX_KEYS_PER_CELL = 32
LISTED_KEYS = 500
ROWS_PER_BLOCK = 500
MAX_SKEWED_KEYS = 100_000


def lookup(
    facts: DataFrame, dimension: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `facts` to a `dimension` with matching key types and at most one row per key.

    Facts with a hot key use a broadcast join against their few dimension rows to avoid a shuffle.
    The rest use a regular join. `how` is `inner`, `left`, `left_semi` or `left_anti`.
    """
    return _join_hot_apart(
        facts, dimension, list(keys), how, build_hot_key_predicate(facts, keys)
    )


def _join_hot_apart(
    facts: DataFrame,
    dimension: DataFrame,
    keys: list[str],
    how: str,
    is_hot: Column | None,
) -> DataFrame:
    if is_hot is None:
        return facts.join(dimension, keys, how)
    hot_df = facts.where(is_hot).join(broadcast(dimension.where(is_hot)), keys, how)
    return (
        facts.where(~is_hot)
        .join(dimension.where(~is_hot), keys, how)
        .unionByName(hot_df)
    )


def size_aware_lookup(
    facts: DataFrame, dimension: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Use a broadcast join if the whole dimension is small enough, otherwise use `lookup`.

    The size check affects only the query plan, not the result.
    """
    if _fits_broadcast(dimension, dimension.count()):
        return facts.join(broadcast(dimension), list(keys), how)
    return lookup(facts, dimension, keys, how)


def bloom_filter_join(
    facts: DataFrame, dimension: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like `size_aware_lookup`, optimized for wide fact tables with many unmatched rows.

    If the dimension is too large to broadcast, a Bloom filter of its keys is broadcast instead, and
    only the facts that pass it are shuffled. The result is the same whichever plan is chosen.
    """
    keys, n_keys = list(keys), dimension.count()
    if _fits_broadcast(dimension, n_keys):
        return facts.join(broadcast(dimension), keys, how)
    if n_keys > FILTER_CELLS * MAX_KEYS_PER_CELL:
        return lookup(facts, dimension, keys, how)

    n_cells = min(n_keys, FILTER_CELLS)
    cell, mask = _bloom_filter_position(dimension, keys, n_cells)
    bloom_df = materialize(
        dimension.groupBy(cell.alias("cell")).agg(bit_or(mask).alias("bits"))
    )
    cell, mask = _bloom_filter_position(facts, keys, n_cells)
    might_match = (bloom_df["cell"] == cell) & (
        bloom_df["bits"].bitwiseAND(mask) == mask
    )
    candidates_df, unmatched_df = (
        facts.join(broadcast(bloom_df), might_match, join_type)
        for join_type in ("semi", "anti")
    )
    joined_df = _join_hot_apart(
        candidates_df, dimension, keys, how, build_hot_key_predicate(facts, keys)
    )
    return joined_df.unionByName(unmatched_df.join(dimension.limit(0), keys, how))


def _bloom_filter_position(
    df: DataFrame, keys: Sequence[str], n_cells: int
) -> tuple[Column, Column]:
    """Return the Bloom filter cell index and bit mask (up to three bits set) for each row's key."""
    key_hash = xxhash64(*[df[key] for key in keys])
    one = lit(1).cast("long")
    positions = [
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    ]
    bit1, bit2, bit3 = (
        call_function("shiftleft", one, position) for position in positions
    )
    return pmod(shiftright(key_hash, 18), n_cells), bit1.bitwiseOR(bit2).bitwiseOR(bit3)


def _fits_broadcast(df: DataFrame, n_rows: int) -> bool:
    if n_rows > BROADCAST_ROWS:
        return False
    if _has_fixed_width(df.schema):
        return True
    size_bytes = F.sum(octet_length(to_json(struct("*"))))
    return (df.agg(size_bytes).first()[0] or 0) <= BROADCAST_BYTES


def _has_fixed_width(kind: DataType) -> bool:
    if isinstance(kind, StructType):
        return all(_has_fixed_width(field.dataType) for field in kind)
    return isinstance(kind, NumericType | BooleanType | DateType | TimestampNTZType)


def filter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows whose key is in `keys_df`, which holds any number of distinct keys.

    A small key set becomes an IN predicate, which can be pushed down to the scan and avoids a
    broadcast in later actions.
    """
    max_inline_keys = min(LISTED_KEYS, BROADCAST_ROWS)
    string_cols = [col(key).cast("string") for key in keys_df.columns]
    key_rows = keys_df.dropna().select(string_cols).take(max_inline_keys + 1)
    if len(key_rows) > max_inline_keys:
        return size_aware_lookup(df, materialize(keys_df), keys_df.columns, "left_semi")

    key_types = [dtype for _, dtype in keys_df.dtypes]
    literals = [
        ", ".join(map("CAST({} AS {})".format, map(quoted, key), key_types))
        for key in key_rows
    ]
    condition = f"({', '.join(keys_df.columns)}) IN (({'), ('.join(literals)}))"
    return df.where(condition if key_rows else "false")


def join_many_to_many(
    tables: Sequence[DataFrame], key: str, rows_per_block: int = ROWS_PER_BLOCK
) -> DataFrame:
    """Inner join tables that may each have multiple rows per `key`.

    A key with n and m input rows produces n * m output rows, which can overload a task long before
    its input is large enough for adaptive query execution to split it. Such keys are salted into
    blocks on both sides, and each pair of blocks is joined independently.
    """
    sides = {f"_side_{index}": df for index, df in enumerate(tables)}
    has_fanout = F.sum(math.prod(map(col, sides))) > F.sum(sum(map(col, sides)))
    stats_df = _count_rows_per_key(sides, key).agg(
        bool_or(_is_hot_key(sides, rows_per_block)), has_fanout
    )
    has_hot_keys, output_exceeds_input = stats_df.first()
    if has_hot_keys:
        return reduce(
            lambda left, right: _salted_block_join(left, right, key, rows_per_block),
            tables,
        )
    if output_exceeds_input:
        # A broadcast join would concentrate the output in the few tasks that scan the other side.
        tables = [df.hint("merge") for df in tables]
    return reduce(lambda left, right: left.join(right, key), tables)


def build_many_to_many_sql(left: str, right: str, key: str) -> str:
    """Express `join_many_to_many` as a single SELECT with no eager steps, for use in a view.

    Both relations need a `salt` column: a deterministic hash that assigns rows to blocks. Only the
    `MAX_SKEWED_KEYS` most skewed keys are split into blocks; the rest are joined unsalted.
    """

    def build_salted_select(relation: str, side: str, other_side: str) -> str:
        return f"""
            SELECT /*+ BROADCAST(grid) */ * EXCEPT (salt, left_blocks, right_blocks),
              pmod(salt, coalesce({side}_blocks, 1)) AS {side}_block,
              explode(sequence(0, coalesce({other_side}_blocks, 1) - 1)) AS {other_side}_block
            FROM {relation} LEFT JOIN grid USING ({key})"""

    return f"""
        WITH counts AS (
          SELECT {key}, sum(side) AS n, sum(1 - side) AS m
          FROM (SELECT {key}, 1D AS side FROM {left} UNION ALL SELECT {key}, 0D FROM {right})
          WHERE {key} IS NOT NULL GROUP BY {key}
        ), grid AS (
          SELECT {key},
            greatest(ceil(n / {ROWS_PER_BLOCK}), 1) AS left_blocks,
            greatest(ceil(m / {ROWS_PER_BLOCK}), 1) AS right_blocks
          FROM counts WHERE greatest(n, 1) * greatest(m, 1) > {ROWS_PER_BLOCK**2}
          ORDER BY left_blocks * right_blocks DESC, {key} LIMIT {MAX_SKEWED_KEYS}
        ), left_cells AS ({build_salted_select(left, "left", "right")}
        ), right_cells AS ({build_salted_select(right, "right", "left")}
        )
        SELECT /*+ MERGE(right_cells) */ * EXCEPT (left_block, right_block)
        FROM left_cells JOIN right_cells USING ({key}, left_block, right_block)"""


def _count_rows_per_key(sides: Mapping[str, DataFrame], key: str) -> DataFrame:
    """Count the rows for each non-null key on each side of the join."""
    keys_df = union_with_source(
        {side: df.select(key) for side, df in sides.items()}, "side"
    )
    return (
        keys_df.dropna()
        .groupBy(key)
        .agg(
            *[
                count_if(col("side") == side).cast("double").alias(side)
                for side in sides
            ]
        )
    )


def _is_hot_key(sides: Iterable[str], rows_per_block: int) -> Column:
    """Return whether a key's estimated join output exceeds that of a single pair of blocks."""
    return math.prod(greatest(side, lit(1)) for side in sides) > rows_per_block**2


def _salted_block_join(
    left: DataFrame, right: DataFrame, key: str, rows_per_block: int
) -> DataFrame:
    sides = {"_left": left, "_right": right}
    hot_keys_df = _count_rows_per_key(sides, key).where(
        _is_hot_key(sides, rows_per_block)
    )
    block_counts = {side: ceil(col(side) / rows_per_block) for side in sides}
    block_counts_df = materialize(hot_keys_df.withColumns(block_counts))
    if block_counts_df.count() <= BROADCAST_ROWS:
        block_counts_df = broadcast(block_counts_df)
    unsalted_df = left.join(block_counts_df, key, "left_anti").join(
        right.join(block_counts_df, key, "left_anti"), key
    )
    salted_df = _salt_and_replicate(left, block_counts_df, key, "_left", "_right").join(
        _salt_and_replicate(right, block_counts_df, key, "_right", "_left"),
        [key, "_left", "_right"],
    )
    return unsalted_df.unionByName(salted_df.drop("_left", "_right"))


def _salt_and_replicate(
    df: DataFrame, block_counts_df: DataFrame, key: str, side: str, other_side: str
) -> DataFrame:
    """Salt rows into this side's blocks and replicate each for every block on the other side."""
    matched_df = df.join(block_counts_df, key).where(col(other_side) > 0)
    # This salt also spreads duplicate rows, but it is nondeterministic, so materialize it first.
    salted_df = materialize(
        matched_df.withColumn(side, pmod(monotonically_increasing_id(), side))
    )
    replicated_df = salted_df.withColumn(
        other_side, explode(sequence(lit(0), col(other_side) - 1))
    )
    return replicated_df.repartition(
        get_shuffle_partitions(df.sparkSession), key, "_left", "_right"
    )
