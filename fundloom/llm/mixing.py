"""Source mixing to target weights with weighted fair queueing, using only native Spark expressions.

Each source is a queue of shuffled documents, repeated for a few epochs. The virtual finish time of a
document copy is its source's cumulative word count divided by the source's target. Ordering copies
by finish time keeps every contiguous slice of the mix close to the target proportions.
See Demers, Keshav and Shenker, "Analysis and simulation of a fair queueing algorithm" (1989).
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    least,
    lit,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from fundloom.llm.columns import array_literal, columns_except, split_words
from fundloom.llm.staging import materialize
from fundloom.operators.joins import skew_safe_join
from fundloom.sources.scratch import ScratchDir

BUDGET_RATIO = 1.5
MAX_EPOCHS = 2


def assign_round_robin_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` by cycling through `weights`, with sources in code point order, nulls last."""
    with ScratchDir(docs.sparkSession) as scratch:
        sources = docs.select("source").distinct().withColumn("one", lit(1))
        ranked = with_running_total(
            sources, [asc_nulls_last("source")], "one", "rank", scratch
        )
        weight = get(
            lit([float(value) for value in weights]),
            ((col("rank") - 1) % len(weights)).cast("int"),
        )
        return materialize(ranked.select("source", weight.alias("weight")))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = BUDGET_RATIO,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Plan how many times, and at which offsets, each row of `docs` (`doc_id`, `source`, `text`) is sampled.

    The budget is `budget_share` times the corpus word count, allocated by `weights` (`source`,
    `weight`). Each target is capped at `max_epochs` times its source's size, and the excess is
    redistributed to the other sources. Documents are never split and the budget is never exceeded.
    Returns `doc_id`, `source`, `key` (a row hash), the word counts `size`, `source_size`, `target`
    and `taken`, and `offsets`, the word offset of each copy in the mix. The result is deterministic
    for a given input and seed.

    Null text has zero words, and documents with no words are not sampled. A null source is treated
    as its own source. Sources without a positive weight get a target of 0, and multiple weights for
    one source are summed. Null IDs, duplicate IDs and duplicate rows count as separate documents;
    ties are broken by source, then key. Other columns are ignored, and empty input returns an empty
    DataFrame.
    """
    if budget_share < 0 or max_epochs < 1:
        raise ValueError("the budget cannot be negative, and one epoch is the least")
    queue_key = struct("source").alias(
        "queue"
    )  # Wrap in a struct to make the join key null-safe
    with ScratchDir(docs.sparkSession) as scratch:
        word_count = size(split_words(col("text"))).cast("long").alias("size")
        doc_sizes = materialize(
            docs.select("doc_id", queue_key, _row_hash(seed).alias("key"), word_count),
            scratch,
        )
        shuffled = with_running_total(
            doc_sizes, ["queue", "key", "doc_id"], "size", "served", scratch
        )

        sources = shuffled.groupBy("queue").agg(
            F.sum("size").alias("source_size"),
            F.min(col("served") - col("size")).alias("served_before"),
        )
        positive_weights = (
            weights.filter(col("weight") > 0)
            .groupBy(queue_key)
            .agg(F.sum("weight").cast("double").alias("weight"))
        )
        sources = materialize(
            sources.join(positive_weights, "queue", "left").fillna(0, ["weight"]),
            scratch,
        )
        target, budget = _allocate_budget(sources, budget_share, max_epochs)
        queued = materialize(
            skew_safe_join(shuffled, sources.withColumn("target", target), "queue"),
            scratch,
        )

        copies = queued.filter((col("size") > 0) & (col("target") > 0)).withColumn(
            "epoch", explode(sequence(lit(0), lit(max_epochs - 1)))
        )
        cumulative_words = (
            col("epoch") * col("source_size") + col("served") - col("served_before")
        )
        finish_times = copies.select(
            "served", "size", (cumulative_words / col("target")).alias("finish")
        )
        scheduled = with_running_total(
            finish_times, ["finish", "served"], "size", "reach", scratch
        )
        within_budget = scheduled.filter(col("reach") <= budget)

        # The running total uniquely identifies every row with at least one word, including duplicates.
        offsets = sort_array(collect_list(col("reach") - col("size"))).alias("offsets")
        plan = skew_safe_join(
            queued,
            within_budget.groupBy("served", "size").agg(offsets),
            ["served", "size"],
        )
        plan = plan.withColumn("offsets", coalesce("offsets", array()))
        sampled_words = (size("offsets") * col("size")).alias("taken")
        return materialize(
            plan.select(
                "doc_id",
                "queue.source",
                "key",
                "size",
                "source_size",
                "target",
                sampled_words,
                "offsets",
            )
        )


def mix(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = BUDGET_RATIO,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Apply `plan_mix` and return one row of `docs` per sampled copy, with its `size` and `offset`."""
    plan = plan_mix(docs, weights, budget_share, max_epochs, seed)
    # Use plain columns as join keys so that deduplication and the join share one shuffle of the text.
    id_hash = xxhash64("doc_id").alias("number")
    join_keys = ["key", "number"]
    copies = plan.select("key", id_hash, "size", explode("offsets").alias("offset"))
    row_struct = struct(*columns_except(docs, "size", "offset")).alias("row")
    unique_docs = (
        docs.select(_row_hash(seed).alias("key"), id_hash, row_struct)
        .repartition(*join_keys)
        .dropDuplicates(join_keys)
    )
    return copies.join(unique_docs, join_keys).select("row.*", "size", "offset")


def with_running_total(
    df: DataFrame,
    order_by: Sequence[Column | str],
    value_col: str,
    output_col: str,
    scratch: ScratchDir,
) -> DataFrame:
    """Add `output_col`, the global cumulative sum of `value_col`, without a single-partition window.

    Rows are range-partitioned by `order_by` and materialized with their partition ID, so task retries
    cannot shift the partition boundaries. Only one sum per partition is collected to the driver.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn("range", spark_partition_id()),
        scratch,
    )
    partition_sums = dict(partitioned.groupBy("range").agg(F.sum(value_col)).collect())
    partition_offsets = list(
        accumulate(
            (partition_sums.get(i, 0) for i in range(max(partition_sums, default=0))),
            initial=0,
        )
    )
    window = (
        Window.partitionBy("range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_total = get(array_literal(partition_offsets, "long"), col("range")) + F.sum(
        value_col
    ).over(window)
    return partitioned.withColumn(output_col, running_total).drop("range")


def _row_hash(seed: int) -> Column:
    return xxhash64(lit(seed), "doc_id", "source", "text")


def _allocate_budget(
    sources: DataFrame, budget_share: float, max_epochs: int
) -> tuple[Column, float]:
    """Return the per-source target expression and the total word budget.

    Uses water-filling: raise the words per unit of weight until no more sources reach their capacity.
    """
    budget = budget_share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    capacity = max_epochs * col("source_size")
    level = 0.0
    while True:
        is_capped = capacity <= level * col("weight")
        capped_words, uncapped_weight = sources.agg(
            F.sum(when(is_capped, capacity)),
            F.sum(when(~is_capped, col("weight").cast("decimal(38, 18)"))),
        ).first()
        next_level = (
            (budget - (capped_words or 0)) / float(uncapped_weight)
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return least(capacity.cast("double"), level * col("weight")), budget
        level = next_level
