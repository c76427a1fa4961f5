"""Load candidate kernels and select the best one by score."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rateloom.models.kernel import TIE_TOLERANCE, Kernel

Candidates = dict[int, Kernel]


def load_candidates(candidates_df: DataFrame) -> Candidates:
    """Collect the candidate kernels, keyed by ascending ``model_id``. They are configuration shipped to every task."""
    if not (rows := candidates_df.collect()):
        raise ValueError("Give at least one candidate kernel.")
    sorted_rows = sorted(rows, key=lambda row: row.model_id)
    return {
        row.model_id: Kernel(row.length_scale, row.alpha, row.noise)
        for row in sorted_rows
    }


def explode_by_model(df: DataFrame, candidates: Candidates, column: str) -> DataFrame:
    """Explode ``column``, an array with one value per candidate, into one row per ``model_id``."""
    other_columns = [name for name in df.columns if name != column]
    exploded_df = df.select(
        *other_columns, F.posexplode_outer(column).alias("model_id", column)
    )
    return exploded_df.withColumn(
        "model_id", F.get(F.lit(list(candidates)).cast("array<bigint>"), "model_id")
    )


def flag_best_candidate(
    scores_df: DataFrame, keys: Sequence[str], score_column: str, highest: bool = False
) -> DataFrame:
    """Add ``is_best``, true for the best-scoring candidate per key, with ties broken by the lowest ``model_id``."""
    key_window = Window.partitionBy(*keys)
    loss = -F.col(score_column) if highest else F.col(score_column)
    min_loss = F.min(loss).over(key_window)
    with_ties_df = scores_df.withColumn(
        "ties",
        loss <= min_loss + TIE_TOLERANCE * F.greatest(F.abs(min_loss), F.lit(1.0)),
    )
    best_model_id = F.min(F.when(F.col("ties"), F.col("model_id"))).over(key_window)
    return with_ties_df.withColumn("is_best", F.col("model_id") == best_model_id).drop(
        "ties"
    )
