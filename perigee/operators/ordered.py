"""Window functions over groups that may be too large for one task.

A standard window sends all rows for a key to one task. Here, hot keys are range-partitioned into
slices by sort order. Each slice is windowed independently, then combined with the partial
aggregates of the other slices, using one summary row per slice. Other keys are not split and need
a single shuffle, as in a standard window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    isnotnull,
    last,
    least,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)

from perigee.functions.arrays import constant_array
from perigee.operators.frames import null_safe_join
from perigee.operators.skew import SAMPLES_PER_SLICE, sample_rows, with_bucket_index
from perigee.runtime.scratch import materialize

_SLICE = "_slice"
_JSON_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over all preceding rows with the same key, or following rows if `backward`.

    `in_order` aggregates values over a window, `whole_slice` aggregates an entire slice given its
    sort key, and `combine` merges the result from the other slices with that of the current slice.
    """

    value: Column
    in_order: Callable[[Column], Column]
    whole_slice: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    backward: bool = False


def sum_before(value: Column) -> RunningAggregate:
    """Sum `value` over the preceding rows, returning zero for the first row."""
    return RunningAggregate(
        value,
        in_order=F.sum,
        whole_slice=lambda sort_key: F.sum(value),
        combine=lambda other_slices, current_slice: zeroifnull(other_slices)
        + zeroifnull(current_slice),
    )


def sum_after(value: Column) -> RunningAggregate:
    """Sum `value` over the following rows, returning zero for the last row."""
    return replace(sum_before(value), backward=True)


def min_before(value: Column) -> RunningAggregate:
    """Take the minimum of `value` over the preceding rows."""
    return RunningAggregate(
        value, in_order=F.min, whole_slice=lambda sort_key: F.min(value), combine=least
    )


def nearest_before(value: Column) -> RunningAggregate:
    """Take the previous non-null value. Wrap `value` in a struct to get a standard lag."""
    return _nearest_non_null(value, max_by, backward=False)


def nearest_after(value: Column) -> RunningAggregate:
    """Take the next non-null value. Wrap `value` in a struct to get a standard lead."""
    return _nearest_non_null(value, min_by, backward=True)


def _nearest_non_null(
    value: Column, agg_func: Callable[[Column, Column], Column], backward: bool
) -> RunningAggregate:
    return RunningAggregate(
        value,
        in_order=lambda values: last(values, ignorenulls=True),
        whole_slice=lambda sort_key: agg_func(value, when(isnotnull(value), sort_key)),
        combine=lambda other_slices, current_slice: coalesce(
            current_slice, other_slices
        ),
        backward=backward,
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by `keys` and sorted by `order`, which must be unique within each key."""

    sliced: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    has_cut_key: Column | None

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> "OrderedGroups":
        """Materialize `df` and split its hot keys into slices."""
        df = materialize(df)
        key_hash = xxhash64(*keys)
        range_key = struct(key_hash.alias("_digest"), *order_by)
        split_points = _choose_split_points(df, key_hash, range_key)
        if not split_points:
            return cls(df.withColumn(_SLICE, lit(0)), keys, order_by, None)

        range_key_type = df.select(range_key).schema[0].dataType
        boundaries = sort_array(
            constant_array(f"[{','.join(split_points)}]", range_key_type)
        )
        sliced_df = with_bucket_index(
            df, _SLICE, range_key, boundaries, len(split_points)
        )
        return cls(sliced_df, keys, order_by, key_hash.isin(set(split_points.values())))

    @property
    def rows(self) -> DataFrame:
        """The underlying DataFrame, including any columns added by `scan`."""
        return self.sliced.drop(_SLICE)

    def where(self, condition: Column) -> "OrderedGroups":
        """Filter rows. Later `scan` calls see only matching rows and reuse the same shuffle."""
        return replace(self, sliced=self.sliced.where(condition))

    def scan(self, **aggregates: RunningAggregate) -> "OrderedGroups":
        """Add one column for each running aggregate."""
        partition_cols = [*self.keys, _SLICE]
        windowed_df = self.sliced.withColumns(
            {
                name: _aggregate_over_window(agg, agg.value, partition_cols, self.order)
                for name, agg in aggregates.items()
            }
        )
        other_slices = dict.fromkeys(aggregates, lit(None))
        if self.has_cut_key is not None:
            # Each split point borders at most two slices, so the broadcast size is bounded.
            summaries_df = broadcast(self._summarise_other_slices(aggregates))
            windowed_df = null_safe_join(
                windowed_df, summaries_df, partition_cols, "left"
            )
            other_slices = {name: col(f"_others.{name}") for name in aggregates}
        combined = {
            name: agg.combine(other_slices[name], col(name))
            for name, agg in aggregates.items()
        }
        return replace(self, sliced=windowed_df.withColumns(combined).drop("_others"))

    def _summarise_other_slices(
        self, aggregates: dict[str, RunningAggregate]
    ) -> DataFrame:
        sort_key = struct(*self.order)
        summaries_df = (
            self.sliced.where(self.has_cut_key)
            .groupBy(*self.keys, _SLICE)
            .agg(
                *[
                    agg.whole_slice(sort_key).alias(name)
                    for name, agg in aggregates.items()
                ]
            )
        )
        other_slices = [
            _aggregate_over_window(agg, col(name), self.keys, [_SLICE]).alias(name)
            for name, agg in aggregates.items()
        ]
        return summaries_df.select(
            *self.keys, _SLICE, struct(*other_slices).alias("_others")
        )


def _choose_split_points(
    df: DataFrame, key_hash: Column, range_key: Column
) -> dict[str, int]:
    """Map JSON-encoded split points for hot keys to their key hashes, at most one per slice."""
    row_number = F.row_number().over(Window.partitionBy(key_hash).orderBy(range_key))
    sample_df = sample_rows(df).select(
        to_json(range_key, _JSON_TIMESTAMP_OPTIONS), key_hash, row_number.alias("place")
    )
    return dict(
        sample_df.where(col("place") % SAMPLES_PER_SLICE == 0).drop("place").collect()
    )


def _aggregate_over_window(
    agg: RunningAggregate,
    value: Column,
    partition_cols: Sequence[str],
    order_by: Sequence[str],
) -> Column:
    # Reverse the sort to look ahead: Spark's unbounded-following frames take quadratic time.
    direction = desc if agg.backward else asc
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*map(direction, order_by))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return agg.in_order(value).over(window)
