"""Skew-safe running aggregates and lag/lead over ordered groups of any size.

A standard window sends a whole group to one task, which fails when one fund holds a third of the
ledger. Here a large group is range-partitioned into consecutive blocks. Windows run per block, and
a summary table with one row per block supplies the carry-over from the other blocks. The results
match those of a standard window.

Block boundaries (`cuts`) come from a hash sample of the rows, so they follow the data distribution,
even within a single timestamp. They affect only how the work is partitioned, never the result.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

# Target number of blocks per shuffle partition; groups smaller than an average partition are not split.
BLOCKS_PER_PARTITION = 4
MIN_BLOCK_ROWS = 2_000

# Oversample and use only every n-th sampled row as a boundary, to balance block sizes.
SAMPLES_PER_BLOCK = 8

# Boundaries are collected and broadcast, so their number is capped; past the cap, blocks grow instead.
MAX_CUTS = 2**16 - 1


@dataclass(frozen=True)
class Measure:
    """An associative aggregate of `value`, with a function that combines two partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def sum_of(value: Column) -> Measure:
    """Return a sum measure that ignores nulls."""
    return Measure(
        value, F.sum, lambda left, right: coalesce(left + right, right, left)
    )


def max_of(value: Column) -> Measure:
    """Return a max measure that ignores nulls."""
    return Measure(value, F.max, greatest)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by `keys`, which must not be null, and sorted by `order`, which must have no ties.

    Call `split` once; the other methods take its result, or rows derived from it. Without
    `rows_per_block`, there are a few blocks for each of the session's shuffle partitions.
    """

    keys: Sequence[str]
    order: Sequence[str]
    rows_per_block: int | None = None

    @property
    def block_keys(self) -> list[str]:
        """The columns that identify a block. Includes `is_cut` so filters on it can be pushed below a window."""
        return [*self.keys, "block", "is_cut"]

    def split(self, rows: DataFrame) -> DataFrame:
        """Add `block`, an index that increases in each group's sort order, and `is_cut`, true for split groups.

        Eagerly scans the sort columns once to compute the block boundaries.
        """
        boundaries, max_boundary_count = self._pick_cuts(rows)
        blocks = rows.join(broadcast(boundaries), list(self.keys), "left").withColumns(
            {"sort_key": struct(*self.order), "block": lit(0)}
        )
        # Binary search for the number of boundaries at or before the row, unrolled to stay in generated code.
        for step in (
            2**power for power in reversed(range(max_boundary_count.bit_length()))
        ):
            step_expr = (
                f"block + IF(get(cuts, block + {step - 1}) <= sort_key, {step}, 0)"
            )
            blocks = blocks.withColumn("block", expr(step_expr))
        # The explode stops the optimizer from inlining the search expression, which would double in size each step.
        block = explode(array("block")).alias("block")
        return blocks.select(
            *rows.columns, block, col("cuts").isNotNull().alias("is_cut")
        )

    def running(self, blocks: DataFrame, **measures: Measure) -> DataFrame:
        """Add each measure as a running aggregate over the group, up to and including the current row."""
        aggregates = {
            name: measure.aggregate(measure.value) for name, measure in measures.items()
        }
        return self._carry(
            blocks,
            {
                name: value.over(self.rows_so_far())
                for name, value in aggregates.items()
            },
            {
                name: measures[name].aggregate(value).over(self.earlier_blocks())
                for name, value in aggregates.items()
            },
            lambda name, carry_over: measures[name].combine(carry_over, col(name)),
        )

    def with_previous(self, blocks: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Add `previous`: a struct of `columns` from the preceding row, null on a group's first row."""
        return self._with_neighbour(blocks, "previous", struct(*columns), lag, max_by)

    def with_next(self, blocks: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Add `next`: a struct of `columns` from the following row, null on a group's last row."""
        return self._with_neighbour(blocks, "next", struct(*columns), lead, min_by)

    def rows_so_far(self) -> WindowSpec:
        """Return the window from the start of the block to the current row."""
        return self._within_block().rowsBetween(Window.unboundedPreceding, 0)

    def earlier_blocks(self) -> WindowSpec:
        """Return the window over a group's preceding blocks, for a table with one row per block."""
        return self._across_blocks().rowsBetween(Window.unboundedPreceding, -1)

    def _within_block(self) -> WindowSpec:
        return Window.partitionBy(self.block_keys).orderBy(*self.order)

    def _across_blocks(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy("block")

    def _pick_cuts(self, rows: DataFrame) -> tuple[DataFrame, int]:
        """Return each large group's sorted boundaries (`cuts`) and the maximum boundary count of any group."""
        shuffle_partitions = int(
            rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        # The sample size is capped, so blocks grow with the table and no row count is needed.
        max_blocks = (
            MAX_CUTS
            if self.rows_per_block
            else min(MAX_CUTS, shuffle_partitions * BLOCKS_PER_PARTITION)
        )
        block_size = self.rows_per_block or MIN_BLOCK_ROWS
        stride = min(SAMPLES_PER_BLOCK, block_size)
        row_hash = xxhash64(*self.keys, *self.order)
        sorted_samples = sort_array(collect_list(struct(*self.order)))
        boundaries = (
            rows.select(*self.keys, *self.order)
            .filter(pmod(row_hash, lit(block_size // stride)) == 0)
            .orderBy(row_hash)
            .limit(max_blocks * stride)
            .groupBy(*self.keys)
            .agg(
                F.filter(
                    sorted_samples, lambda _, index: index % stride == stride - 1
                ).alias("cuts")
            )
            .filter(size("cuts") >= BLOCKS_PER_PARTITION)
        )
        arrow_table = boundaries.toArrow()
        return rows.sparkSession.createDataFrame(arrow_table, boundaries.schema), max(
            map(len, arrow_table["cuts"]), default=0
        )

    def _with_neighbour(
        self,
        blocks: DataFrame,
        name: str,
        row: Column,
        offset_fn: Callable,
        boundary_agg: Callable,
    ) -> DataFrame:
        return self._carry(
            blocks,
            {name: offset_fn(row).over(self._within_block())},
            {
                name: offset_fn(boundary_agg(row, struct(*self.order))).over(
                    self._across_blocks()
                )
            },
            coalesce,
        )

    def _carry(
        self,
        blocks: DataFrame,
        per_row: Mapping[str, Column],
        per_block: Mapping[str, Column],
        combine: Callable[[str, Column], Column],
    ) -> DataFrame:
        """Add the `per_row` columns, then `combine` each, by name, with the carry-over from other blocks."""
        partial_results = blocks.withColumns(dict(per_row))
        carry_over = (
            blocks.filter("is_cut")
            .groupBy(self.block_keys)
            .agg(*(value.alias(f"carried_{name}") for name, value in per_block.items()))
        )
        types = dict(partial_results.dtypes)
        combined = {
            name: combine(name, col(f"carried_{name}").cast(types[name]))
            for name in per_row
        }
        return (
            partial_results.join(carry_over, self.block_keys, "left")
            .withColumns(combined)
            .select(partial_results.columns)
        )
