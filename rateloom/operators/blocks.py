"""Partition series into bounded-size blocks so that order-dependent work never runs a long series in a single task.

A short series is a single block. A long series is split according to its density, so boundaries can fall months apart,
within one second, or between duplicates of a tick. Each block also gets a copy of the ticks immediately before and
after it, its *context*, so a window over the block gives exact results for its *core* ticks::

    series    a b c d e f g h i
    block 1   a b c(d)
    block 2    (b c)d e f(g)
    block 3          (e f)g h i        before=2, after=1
"""

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import reduce
from math import ceil

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from rateloom.functions.quotes import is_finite
from rateloom.models.arrays import run_start_mask, sort_order
from rateloom.operators.cuts import SLACK, split_long_series
from rateloom.operators.packed import (
    Columns,
    Results,
    flat_map_partitions,
    flat_map_rows,
    pack_within_partitions,
)
from rateloom.schemas import TICK_ORDER
from rateloom.session import materialize

BLOCK_ROWS_SETTING = "spark.rateloom.blockRows"
DEFAULT_BLOCK_ROWS = 500_000

# Approximate number of block summaries merged at each node of the tree aggregation.
FAN_IN = 64

# Approximate number of full blocks per task when ticks are sorted as individual rows.
BLOCKS_PER_TASK = 2

# A partial aggregate: named scalars and arrays whose size does not depend on the number of ticks.
Summary = dict[str, np.ndarray | float]


@dataclass(frozen=True)
class Block:
    """A single block within a task, stored as sorted column arrays. Rows ``start`` to ``stop`` are its core rows.

    Timestamps are epoch microseconds. ``extras`` holds the ``block`` number and any columns added by ``Blocks.attach``.
    """

    columns: dict[str, np.ndarray]
    start: int
    stop: int
    extras: dict[str, object]

    def __getitem__(self, name: str) -> np.ndarray:
        return self.columns[name]

    @property
    def own(self) -> slice:
        return slice(self.start, self.stop)

    @property
    def series_length(self) -> int:
        """The number of ticks in the whole series. Requires ``Blocks.numbered``."""
        return self.extras["series_length"] if self.extras["block"] else self.stop

    @property
    def tick_no(self) -> np.ndarray:
        """The 0-based index of each row within its series. Requires ``Blocks.numbered``."""
        ticks_before = self.extras["ticks_before"] if self.extras["block"] else 0
        return np.arange(len(self["rate"])) + ticks_before - self.start


def add_summaries(left: Summary, right: Summary) -> Summary:
    """Sum two summaries by key, treating missing keys as 0."""
    return {name: left.get(name, 0) + right.get(name, 0) for name in left | right}


@dataclass(frozen=True)
class Blocks:
    """Ticks labelled with ``block`` and ``side``, where ``side`` is 0 for core rows and -1 or 1 for context rows.

    Block numbers increase along a series, and an unsplit series is block 0. ``most_blocks`` estimates the number of
    blocks in the longest series, and is exactly 1 if no series was split. ``full_blocks`` estimates the total tick
    count in units of full blocks.
    """

    rows: DataFrame
    order: tuple[str, ...] = TICK_ORDER
    distinct: bool = False
    most_blocks: int = 1
    full_blocks: int = 1
    attached: tuple[Callable[[DataFrame], DataFrame], ...] = ()

    @property
    def any_cut(self) -> bool:
        return self.most_blocks > 1

    @property
    def window_rows(self) -> DataFrame:
        """``rows``, repartitioned for a window sort when the row count calls for more than one task.

        Adaptive query execution sizes partitions by compressed bytes, but a tick takes about 10x that during a sort.
        """
        if (n_tasks := ceil(self.full_blocks / BLOCKS_PER_TASK)) <= 1:
            return self.rows
        parallelism = self.rows.sparkSession.sparkContext.defaultParallelism
        # Spark drops a constant block number from a window's partition keys, so including it would add a second shuffle.
        partition_keys = ("series", "block") if self.any_cut else ("series",)
        return self.rows.repartition(max(n_tasks, parallelism), *partition_keys)

    @property
    def window(self) -> WindowSpec:
        """The per-block window spec to use on ``window_rows`` instead of a window over the whole series."""
        return Window.partitionBy("series", "block").orderBy(*self.order)

    def of_cut_series(self) -> "Blocks":
        return replace(self, rows=self.rows.filter(F.col("block") > 0))

    def places(self) -> DataFrame:
        """Return ``ticks_before``, ``ticks_after`` and ``series_length`` for each block of every split series."""
        core_df = self.of_cut_series().rows.filter(is_core_row())
        block_counts_df = (
            (core_df.distinct() if self.distinct else core_df)
            .groupBy("series", "block")
            .count()
        )
        series_window = Window.partitionBy("series")
        total_count = F.sum("count").over(series_window)
        running_count = F.sum("count").over(series_window.orderBy("block"))
        return block_counts_df.select(
            "series",
            "block",
            (running_count - F.col("count")).alias("ticks_before"),
            (total_count - running_count).alias("ticks_after"),
            total_count.alias("series_length"),
        )

    def attach(self, transform: Callable[[DataFrame], DataFrame]) -> "Blocks":
        """Register a ``transform`` on the packed blocks (one row each). Columns it adds appear in ``Block.extras``."""
        return replace(self, attached=(*self.attached, transform))

    def numbered(self) -> "Blocks":
        """Attach each block's offset within its series and the series length."""
        if not self.any_cut:
            return self
        return self.attach(
            lambda packed_df: packed_df.join(self.places(), ["series", "block"], "left")
        )

    def map(self, func: Callable[[Block], Columns | None], schema: str) -> DataFrame:
        """Apply ``func`` to each block. The result has ``series`` followed by the columns of ``schema``."""
        order, distinct = self.order, self.distinct

        def process_row(row: dict) -> Columns | None:
            return (
                func(_build_sorted_block(row, order, distinct))
                if row["n_own"]
                else None
            )

        return flat_map_rows(self._pack(), process_row, schema)

    def map_stream(
        self, func: Callable[[Iterator[Block]], Results], schema: str
    ) -> DataFrame:
        """Like ``map``, but ``func`` receives an iterator over a partition's blocks, so it can batch them."""
        order, distinct = self.order, self.distinct

        def process_partition(rows: Iterator[dict]) -> Results:
            return func(
                _build_sorted_block(row, order, distinct)
                for row in rows
                if row["n_own"]
            )

        return flat_map_partitions(self._pack(), process_partition, schema)

    def reduce(
        self,
        summarise: Callable[[Block], Summary | None],
        finalise: Callable[[Summary], Columns],
        schema: str,
        merge: Callable[[Summary, Summary], Summary] = add_summaries,
    ) -> DataFrame:
        """Tree-aggregate each series: summarise its blocks, merge the summaries in any order, and finalise into rows."""
        partial_schema = "part bigint, summary binary"

        def aggregate_single_block(block: Block) -> Columns | None:
            summary = summarise(block)
            return summary and finalise(summary)

        def compute_partial(block: Block) -> Columns | None:
            summary = summarise(block)
            return summary and {
                "part": [block.extras["block"]],
                "summary": [pickle.dumps(summary)],
            }

        def merge_summaries(row: dict) -> Summary:
            return reduce(merge, map(pickle.loads, sorted(row["summaries"])))

        def merge_bucket(row: dict) -> Columns:
            return {
                "part": [row["part"]],
                "summary": [pickle.dumps(merge_summaries(row))],
            }

        def group_into_buckets(partials_df: DataFrame, n_buckets: int) -> DataFrame:
            bucket = F.pmod(F.xxhash64("part"), F.lit(n_buckets)).alias("part")
            return partials_df.groupBy("series", bucket).agg(
                F.collect_list("summary").alias("summaries")
            )

        if not self.any_cut:
            return self.map(aggregate_single_block, schema)
        partials_df, n_buckets = (
            self.map(compute_partial, partial_schema),
            self.most_blocks,
        )
        while (n_buckets := ceil(n_buckets / FAN_IN)) > 1:
            partials_df = flat_map_rows(
                group_into_buckets(partials_df, n_buckets), merge_bucket, partial_schema
            )
        return flat_map_rows(
            group_into_buckets(partials_df, 1),
            lambda row: finalise(merge_summaries(row)),
            schema,
        )

    def _pack(self) -> DataFrame:
        """Pack each block into one row of arrays. Packing is map-side, so the shuffle and Arrow move arrays, not ticks.

        The arrays stay aligned because a single aggregation collects them from the same rows, which contain no nulls.

        That aggregation sorts each map task's input at over 100 bytes per row and would spill most of a large input
        split, so the ticks of a large table are first packed into short arrays within each partition.
        """
        if self.full_blocks > SLACK:
            input_df = pack_within_partitions(
                self.rows, ("series", "block", "side"), self.order
            )
            ticks_per_row = F.size(self.order[0])
            array_aggs = [
                F.flatten(F.collect_list(name)).alias(name) for name in self.order
            ]
        else:
            input_df, ticks_per_row = self.rows, F.lit(1)
            array_aggs = [F.collect_list(name).alias(name) for name in self.order]
        packed_df = input_df.groupBy("series", "block").agg(
            F.sum(F.when(F.col("side") < 0, ticks_per_row).otherwise(0)).alias(
                "n_lead"
            ),
            F.sum(F.when(is_core_row(), ticks_per_row).otherwise(0)).alias("n_own"),
            *array_aggs,
        )
        for transform in self.attached:
            packed_df = transform(packed_df)
        return packed_df


def is_core_row() -> Column:
    """Return a predicate for the non-context rows of ``Blocks.rows``. Filter on it after applying window functions."""
    return F.col("side") == 0


def single_block_per_series(
    ticks_df: DataFrame, order: tuple[str, ...] = TICK_ORDER, distinct: bool = False
) -> Blocks:
    """Put each series in a single block. Use when every series is already known to be short."""
    valid_df = ticks_df.filter(is_finite(F.col("rate"))).filter(
        " AND ".join(f"{name} IS NOT NULL" for name in order)
    )
    return Blocks(
        valid_df.selectExpr("series", *order, "0L AS block", "0 AS side"),
        order,
        distinct,
    )


def get_block_size(spark: SparkSession, default: int = DEFAULT_BLOCK_ROWS) -> int:
    return int(spark.conf.get(BLOCK_ROWS_SETTING, str(default)))


def split_series(
    ticks_df: DataFrame,
    before: int = 0,
    after: int = 0,
    *,
    order: tuple[str, ...] = TICK_ORDER,
    distinct: bool = False,
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> Blocks:
    """Split the ticks that have a finite rate into blocks with at least ``before`` and ``after`` ticks of context.

    Blocks keep the columns in ``order``. Each holds about ``block_rows`` rows (or ``spark.rateloom.blockRows``), and at
    most about ``cuts.SLACK`` times that. A single eagerly drawn sample finds the long series and their split points, so
    ``ticks_df`` should be cheap to scan. If ``distinct`` is true, ``map`` and ``reduce`` receive deduplicated ticks.
    """
    block_rows = max(
        get_block_size(ticks_df.sparkSession, block_rows), 2 * (before + after + 1)
    )
    unsplit = single_block_per_series(ticks_df, order, distinct)
    split_result = split_long_series(unsplit.rows, order, block_rows, before, after)
    if split_result is None:
        # Only duplicate ticks can prevent a split. Deduplicate, or add a tiebreaker so boundaries can fall between them.
        if distinct:
            unique_df = unsplit.rows.distinct()
        else:
            unique_df = unsplit.rows.withColumn("copy", F.monotonically_increasing_id())
            order = (*order, "copy")
        split_result = split_long_series(
            materialize(unique_df), order, block_rows, before, after
        )
    blocks_df, most_blocks, full_blocks = split_result
    return Blocks(blocks_df, order, distinct, most_blocks, full_blocks)


def _build_sorted_block(row: dict, order: tuple[str, ...], distinct: bool) -> Block:
    sort_indices = sort_order([row[name] for name in order])
    columns = {name: row[name][sort_indices] for name in order}
    start = row["n_lead"]
    stop = row["n_lead"] + row["n_own"]
    if distinct:
        is_first = run_start_mask(*columns.values())
        start = np.count_nonzero(is_first[:start])
        stop = np.count_nonzero(is_first[:stop])
        columns = {name: values[is_first] for name, values in columns.items()}
    return Block(columns, int(start), int(stop), row)
