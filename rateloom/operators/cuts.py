"""Range-partition long series into blocks. See ``blocks`` for what blocks are and how to use them.

Split points are ticks drawn from a sample, so they adapt to the density of the data. Sampling only affects where the
boundaries fall; every row is owned by exactly one block.
"""

from math import ceil

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from rateloom.session import cached, materialize_lookup_table

# Splitting costs a sample and a join, so a series is only split once it exceeds this many blocks.
SLACK = 4

# Maximum number of sub-blocks per block in one pass. This bounds the sample and the split points held by one task.
FAN_OUT = 4_096

_SAMPLES_PER_BLOCK = 512
# Each block's sample is this many times its context size, so context rows add about 1/16 to a split series.
_SAMPLES_PER_CONTEXT_TICK = 16


def split_long_series(
    rows: DataFrame, order: tuple[str, ...], block_rows: int, before: int, after: int
) -> tuple[DataFrame, int, int] | None:
    """Assign ``block`` and ``side`` to ``rows``, making as many passes over one sample as the longest series needs.

    Also returns the estimated block counts of the longest series and of all rows. Returns None if so many rows tie on
    ``order`` that some block would remain oversized.
    """
    spacing = min(
        block_rows,
        max(_SAMPLES_PER_BLOCK, _SAMPLES_PER_CONTEXT_TICK * (before + after)),
    )
    with cached(rows.sample(spacing / block_rows, seed=0)) as sample:
        sizes = (
            sample.groupBy("series").count().agg(F.max("count"), F.sum("count")).first()
        )
        max_samples, total_samples = (size or 0 for size in sizes)
        max_blocks = ceil(max_samples / spacing) if max_samples > SLACK * spacing else 1
        blocks_per_range = max_blocks
        while blocks_per_range > 1:
            blocks_per_range = ceil(SLACK * blocks_per_range / FAN_OUT)
            splits = _choose_split_points(
                sample.sample(1 / blocks_per_range, seed=1),
                order,
                spacing,
                before,
                after,
            )
            stats = Observation()
            metrics = F.max("widest").alias("widest"), F.max(F.size("bounds")).alias(
                "most_bounds"
            )
            splits = materialize_lookup_table(splits.observe(stats, *metrics))
            if (stats.get["widest"] or 0) > SLACK * spacing:
                return None
            rows, sample = (
                _apply_split_points(df, splits, order, stats.get["most_bounds"] or 0)
                for df in (rows, sample)
            )
    return rows, max_blocks, ceil(total_samples / spacing)


def _choose_split_points(
    sample: DataFrame, order: tuple[str, ...], spacing: int, before: int, after: int
) -> DataFrame:
    """Choose every ``spacing``-th distinct sampled tick of each oversized block as a split point.

    ``bounds`` holds three ticks per split: the start of the preceding context, the split point, and the end of the
    following context. The sample is a subset of the data, so going back ``before`` sampled ticks covers at least that
    many actual ticks. ``widest`` is the maximum number of sampled rows between two split points.
    """
    return sample.sparkSession.sql(
        f"""
        WITH ticks AS (
            SELECT series, block, struct({", ".join(order)}) AS tick, count(*) AS copies
            FROM {{sample}} GROUP BY ALL),
        numbered AS (
            SELECT *, least((row_number() OVER along - 1) DIV {spacing}, {FAN_OUT - 1}) AS piece,
                   array(lag(tick, {before}) OVER along, tick, lead(tick, {after}) OVER along) AS bounds
            FROM ticks WINDOW along AS (PARTITION BY series, block ORDER BY tick)),
        pieces AS (
            SELECT series, block, piece, sum(copies) AS width, min_by(bounds, tick) AS bounds
            FROM numbered GROUP BY ALL)
        SELECT series, block, max(width) AS widest,
               flatten(sort_array(collect_list(bounds) FILTER (WHERE piece > 0 AND bounds[2] IS NOT NULL))) AS bounds
        FROM pieces GROUP BY series, block HAVING sum(width) > {SLACK * spacing}
        """,
        sample=sample,
    )


def _apply_split_points(
    rows: DataFrame, splits: DataFrame, order: tuple[str, ...], max_bounds: int
) -> DataFrame:
    """Assign each row to its new block, and replicate rows near a split point to the adjacent block as context."""
    joined = rows.join(splits, ["series", "block"], "left").withColumn(
        "passed", F.lit(0)
    )
    # Binary search for the number of bounds at or below the tick, using one projection per step.
    for step in (2**bit for bit in reversed(range(max_bounds.bit_length()))):
        bound_reached = (
            f"get(bounds, passed + {step - 1}) <= struct({', '.join(order)})"
        )
        joined = joined.withColumn(
            "passed", F.expr(f"passed + if({bound_reached}, {step}, 0)")
        )
    # The coalesce keeps the block non-nullable. Spark would otherwise push a null check down through the search,
    # doubling the expression size at each step.
    block_expr = f"coalesce(block * {FAN_OUT + 1} + if(bounds IS NULL, 0, (passed + 1) DIV 3 + 1), 0) AS block"
    shift_expr = "explode(CASE passed % 3 WHEN 1 THEN array(0, 1) WHEN 2 THEN array(0, -1) ELSE array(0) END) AS shift"
    replicated = joined.selectExpr(
        "series", *order, "side", "passed", block_expr
    ).selectExpr("*", shift_expr)
    return replicated.selectExpr(
        "series", *order, "block + shift AS block", "if(side = 0, -shift, side) AS side"
    )
