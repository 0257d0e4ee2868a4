"""Mix data sources according to target weights.

Each source is first repeated for whole epochs. The remainder of its target is filled by weighted
sampling without replacement (Efraimidis and Spirakis, 2006): each document gets an exponential key
divided by its quality, and documents are selected in key order until the word budget is met. Only
each source's cutoff key is joined back to the documents, so their texts are never shuffled.
"""

import operator
import string
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count_if,
    floor,
    greatest,
    inline,
    isnull,
    least,
    lit,
    log,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from perigee.llm.documents import (
    join_results,
    document_key,
    unused_column_name,
    with_struct_fields,
)
from perigee.llm.texts import map_text_batches
from perigee.operators.ordered import OrderedGroups, sum_before
from perigee.runtime.scratch import materialize
from perigee.runtime.session import pickle_module_by_value

pickle_module_by_value(__name__)

MIN_QUALITY = 0.01
_NON_PROSE_BYTES = (
    string.ascii_uppercase + string.digits + string.punctuation
).encode()

# Adds a `weight` column to a DataFrame with one row per `source`.
Weighting = Callable[[DataFrame], DataFrame]


def weights_by_name(weights: Mapping[str | None, float]) -> Weighting:
    """Assign weights by source name. Unlisted sources get a weight of zero."""
    cases = [
        when(col("source").eqNullSafe(name), weight) for name, weight in weights.items()
    ]
    return lambda sources: sources.withColumn("weight", coalesce(*cases, lit(0.0)))


def round_robin_weights(weights: Sequence[float]) -> Weighting:
    """Assign weights to sources round-robin, in code point order with null last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        keyed = sources.withColumns({"all": lit(0), "is_null": isnull("source")})
        ordered = OrderedGroups.of(keyed, ["all"], ["is_null", "source"])
        weight_index = (col("earlier") % len(weights)).cast("int")
        numbered = ordered.scan(earlier=sum_before(lit(1))).rows
        return numbered.select(
            *sources.columns, lit(list(weights))[weight_index].alias("weight")
        )

    return assign_weights


def size_and_quality() -> Column:
    """Compute the `size` in words and a `quality` between 0 and 1 for the `text` column.

    Quality decreases with the fraction of capitals, digits, punctuation and consecutive duplicate words.
    """

    def measure_text(text: bytes) -> tuple[int, float]:
        words = text.split()
        prose_ratio = len(text.translate(None, _NON_PROSE_BYTES)) / max(len(text), 1)
        repeat_ratio = sum(map(operator.eq, words, words[1:])) / max(len(words), 1)
        return len(words), prose_ratio * (1 - repeat_ratio)

    return map_text_batches(
        lambda texts: list(map(measure_text, texts)),
        "struct<size: long, quality: double>",
    )


def source_targets(sources: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Add each source's `target`, given its `source_size` and `weight`.

    Allocates `share` of the total size by weight, capping each target at `max_epochs` times the source
    size. Any excess is redistributed by weight, and is discarded only if no source can absorb it.
    """
    weight = greatest(col("weight").cast("double"), lit(0.0))
    max_target = (max_epochs * col("source_size")).cast("double")
    scale, prev_n_capped = 0.0, None
    while True:
        is_capped = max_target <= scale * weight
        remaining_budget = share * F.sum("source_size") - F.sum(
            when(is_capped, max_target).otherwise(0)
        )
        next_scale = try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        n_capped, next_scale = sources.agg(count_if(is_capped), next_scale).first()
        if n_capped == prev_n_capped or next_scale is None:
            return sources.withColumn("target", least(max_target, scale * weight))
        scale = max(scale, next_scale)
        prev_n_capped = n_capped


def plan_mix(
    docs: DataFrame,
    weighting: Weighting,
    share: float = 1.0,
    max_epochs: int = 3,
    measure: Callable[[], Column] = size_and_quality,
    seed: int = 0,
) -> DataFrame:
    """Add each document's `size`, its source's `source_size` and `target`, and its `copies` in the mix.

    Documents are never split; the last is included only if it brings its source closer to the target.
    `measure` returns a struct of `size` and `quality`; nulls default to 0 and `MIN_QUALITY`.
    The mix is deterministic for a given seed, regardless of partitioning. A null `source` is its own
    group, a null text has size zero, and rows with the same id and text are sampled together.
    """
    source_key = struct("source")
    temp_col = unused_column_name(docs)
    size = coalesce(col(temp_col)["size"].cast("long"), lit(0))
    sample_key = _sampling_key(
        greatest(col(temp_col)["quality"], lit(MIN_QUALITY)), seed
    )
    measured = docs.withColumn(temp_col, measure())

    candidates = measured.select("source", size.alias("size"), sample_key.alias("draw"))
    ordered = OrderedGroups.of(candidates, ["source"], ["draw"])
    sizes = ordered.rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(materialize(weighting(sizes)), share, max_epochs)
    epochs = zeroifnull(floor(try_divide("target", "source_size"))).alias("epochs")
    budgets = targets.select(source_key.alias("of"), "source_size", "target", epochs)

    remaining_budget = col("target") - col("epochs") * col("source_size")
    running_totals = materialize(ordered.scan(earlier=sum_before(col("size"))).rows)
    cutoffs = (
        join_results(running_totals, source_key, budgets)
        .where(col("earlier") + col("size") / 2 < remaining_budget)
        .groupBy(source_key.alias("of"))
        .agg(F.max("draw").alias("last_draw"))
    )
    rule = struct("source_size", "target", "epochs", "last_draw").alias(
        f"{temp_col}_rule"
    )
    rules = materialize(budgets.join(cutoffs, "of", "left").select("of", rule))

    rule = col(f"{temp_col}_rule")
    copies = rule["epochs"] + when(sample_key <= rule["last_draw"], 1).otherwise(0)
    source_fields = [rule[field].alias(field) for field in ("source_size", "target")]
    result = struct(size.alias("size"), *source_fields, copies.alias("copies"))
    return with_struct_fields(join_results(measured, source_key, rules), result).drop(
        temp_col, f"{temp_col}_rule"
    )


def _sampling_key(quality: Column, seed: int) -> Column:
    """Return the sampling sort key: an exponential key, with the document key as a tiebreaker."""
    uniform = (
        shiftrightunsigned(xxhash64(lit(seed), document_key()), 12) + 0.5
    ) / 2**52
    return struct((-log(uniform) / quality).alias("key"), document_key())


def mix_documents(docs: DataFrame, weighting: Weighting, **settings) -> DataFrame:
    """Repeat each row of `docs`, unchanged, by the `copies` that `plan_mix` computes with `settings`."""
    temp_col = unused_column_name(docs)
    planned = plan_mix(docs.withColumn(temp_col, struct("*")), weighting, **settings)
    return planned.select(inline(array_repeat(temp_col, col("copies").cast("int"))))
