"""Sample sources to target weights using hash thresholds, with no corpus sort or Python UDFs.

Each document gets a sampling hash. If a source's target is 1.4 times its size, every document is
emitted once, and those below the hash threshold covering 40% of its tokens are emitted again. A
histogram of tokens by source and hash bucket locates the bucket containing that threshold. Only
that bucket is subdivided, until a single document remains. All budgets use the same hashes, so
the sample for a smaller budget is a subset of the sample for any larger one.

Documents are never shuffled by source, because each task pre-aggregates its own histogram. Only
the table of sources, with one row per source, is sorted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    regexp_count,
    row_number,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from trendweir.llm.texts import WORD_PATTERN
from trendweir.operators.joins import lookup_join, null_safe_join
from trendweir.sources.scratch import materialize

# Each histogram splits its hash range into 2 ** BUCKET_BITS buckets.
BUCKET_BITS = 12

_DRAW_BITS = 60


def word_count(text: Column) -> Column:
    """Count words separated by ASCII whitespace. Null text returns 0."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def sampling_hash(seed: int = 0) -> Column:
    """Return the hash that determines a document's sampling order within its source."""
    return shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text"), 64 - _DRAW_BITS)


def measure_documents(
    docs: DataFrame, size: Column | None = None, seed: int = 0
) -> DataFrame:
    """Scan the documents once and materialize `doc_id`, `source`, `size` and `draw` (the hash).

    `size` defaults to the word count. Null sizes become 0.
    """
    size = (
        word_count(col("text")) if size is None else coalesce(size.cast("long"), lit(0))
    )
    columns = "doc_id", "source", size.alias("size"), sampling_hash(seed).alias("draw")
    return materialize(docs.select(*columns))


def cyclic_weights(doc_stats: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` round-robin, in ascending source order with nulls last."""
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    weight = lit([float(value) for value in weight_cycle])[
        source_index % len(weight_cycle)
    ]
    return (
        doc_stats.select("source").distinct().select("source", weight.alias("weight"))
    )


def plan_mix(
    doc_stats: DataFrame,
    weights: DataFrame,
    budgets: Sequence[float] = (1.0,),
    max_epochs: float = 1.0,
    bucket_bits: int = BUCKET_BITS,
) -> DataFrame:
    """Compute `source_size`, `target`, full `epochs` and hash `threshold` per budget and source.

    A budget is a multiple of the corpus size, allocated to sources in proportion to `weight`.
    Targets are capped at `max_epochs` times the source size, and the excess is redistributed by
    weight. Null is treated as its own source, and sources without a positive weight get nothing.
    The boundary document is included if that brings the total closer to the target, so the error
    is at most half a document per source. Rows with the same id and text count as one document.
    """
    targets = _allocate_targets(doc_stats, weights, budgets, max_epochs)
    epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    remaining_tokens = col("target") - epochs * col("source_size")
    columns = {
        "epochs": epochs,
        "threshold": lit(0).cast("long"),
        "missing": remaining_tokens,
        "is_open": remaining_tokens > 0,
    }
    plan = materialize(targets.withColumns(columns))
    for bits in range(_DRAW_BITS, 0, -bucket_bits):
        if plan.filter("is_open").isEmpty():
            break
        refined = _refine_thresholds(
            doc_stats, plan.filter("is_open"), bits, max(bits - bucket_bits, 0)
        )
        plan = materialize(plan.filter(~col("is_open")).unionByName(refined))
    return plan.drop("missing", "is_open")


def add_copy_counts(doc_stats: DataFrame, plan: DataFrame) -> DataFrame:
    """Add `source_size`, `target` and `copies` from a single-budget plan.

    The input must have `source` and `draw` columns.
    """
    joined = lookup_join(doc_stats, plan.drop("budget"), ["source"])
    copies = col("epochs") + (col("draw") < col("threshold")).cast("long")
    return joined.withColumn("copies", coalesce(copies, lit(0))).drop(
        "epochs", "threshold"
    )


def apply_mix(docs: DataFrame, plan: DataFrame, seed: int = 0) -> DataFrame:
    """Emit each document, unchanged, as many times as a single-budget plan specifies.

    `seed` must match the one passed to `measure_documents`. Null and empty texts have size 0 and
    are sampled at their source's rate. Duplicate rows get the same copy count. Extra columns are
    preserved regardless of name, and empty input returns an empty result.
    """
    hashed = docs.select(
        "source", sampling_hash(seed).alias("draw"), struct("*").alias("record")
    )
    repeats = array_repeat(lit(True), col("copies").cast("int"))
    return (
        add_copy_counts(hashed, plan)
        .select("record", explode(repeats))
        .select("record.*")
    )


def _allocate_targets(
    doc_stats: DataFrame,
    weights: DataFrame,
    budgets: Sequence[float],
    max_epochs: float,
) -> DataFrame:
    """Allocate targets by water-filling: each source gets min(cap, weight * shared level)."""
    source_sizes = doc_stats.groupBy("source").agg(F.sum("size").alias("source_size"))
    source_weights = weights.groupBy("source").agg(F.sum("weight").alias("weight"))
    sources = null_safe_join(
        source_sizes, source_weights, ["source"], "left"
    ).withColumn("budget", explode(lit(sorted({float(budget) for budget in budgets}))))
    weight = greatest(col("weight").cast("double"), lit(0.0))
    cap = when(weight > 0, col("source_size") * float(max_epochs)).otherwise(0.0)

    budget_window = Window.partitionBy("budget")
    cap_window = budget_window.orderBy(try_divide(cap, weight), "source")
    prior_caps = (
        F.sum(cap).over(cap_window.rowsBetween(Window.unboundedPreceding, 0)) - cap
    )
    prior_weight = (
        F.sum(weight).over(cap_window.rowsBetween(Window.unboundedPreceding, 0))
        - weight
    )
    total = col("budget") * F.sum("source_size").over(budget_window)
    # Candidate level if only the preceding sources are capped. The final level is the maximum.
    level = try_divide(
        total - prior_caps, F.sum(weight).over(budget_window) - prior_weight
    )
    with_level = sources.withColumn("level", level)
    target = least(cap, weight * F.max("level").over(budget_window))
    return with_level.select("budget", "source", "source_size", target.alias("target"))


def _refine_thresholds(
    doc_stats: DataFrame, pending: DataFrame, bits: int, next_bits: int
) -> DataFrame:
    """Narrow each pending search range (`2 ** bits` hashes from `threshold`) to one sub-bucket."""

    def bucket_start(width_bits: int) -> Column:
        return shiftleft(shiftright("draw", width_bits), width_bits)

    join_keys = ["source", "threshold"]
    bucketed = doc_stats.filter(col("size") > 0).withColumn(
        "threshold", bucket_start(bits)
    )
    if bits < _DRAW_BITS:
        bucketed = lookup_join(
            bucketed, pending.select(*join_keys).distinct(), join_keys, "left_semi"
        )
    histogram = bucketed.groupBy(
        *join_keys, bucket_start(next_bits).alias("bucket")
    ).agg(
        F.sum("size").alias("tokens"), (F.min("draw") < F.max("draw")).alias("is_mixed")
    )

    tokens = col("tokens")
    running_total = F.sum(tokens).over(
        Window.partitionBy("budget", "source").orderBy("bucket")
    )
    candidates = null_safe_join(histogram, pending, join_keys).withColumn(
        "missing", col("missing") - (running_total - tokens)
    )
    group_cols = ["budget", "source", "source_size", "target", "epochs"]
    last_bucket = F.max(struct("bucket", "tokens", "is_mixed", "missing")).alias("last")
    boundary = (
        candidates.filter(col("missing") > 0).groupBy(*group_cols).agg(last_bucket)
    )

    is_included = ~col("is_mixed") & (2 * col("missing") >= tokens)
    return boundary.select(*group_cols, "last.*").select(
        *group_cols,
        (col("bucket") + is_included.cast("long") * (1 << next_bits)).alias(
            "threshold"
        ),
        "missing",
        col("is_mixed").alias("is_open"),
    )
