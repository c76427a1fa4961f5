"""Replay a stored table to a streaming job in its original arrival order."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rateloom import files
from rateloom.sources.inputs import stream_parquet
from rateloom.sources.tables import write_parquet


def replay_in_batches(
    df: DataFrame, time_column: str, input_dir: str, count: int
) -> Iterator[DataFrame]:
    """Append ``df`` to ``input_dir`` in ``count`` equal time intervals, yielding a stream of the directory after each.

    Run the job to completion on each yielded stream, so that each interval is fully processed before the next begins.
    """
    micros = F.unix_micros(time_column)
    min_micros, max_micros = (
        bound or 0 for bound in df.agg(F.min(micros), F.max(micros)).first()
    )
    interval = (max_micros - min_micros) // count + 1
    batched_df = df.withColumn(
        "delivery", F.floor((micros - min_micros) / interval)
    ).hint("rebalance", "delivery")
    with files.staging_folder(df.sparkSession, input_dir) as staging_dir:
        write_parquet(batched_df, staging_dir, partition_by=["delivery"])
        for index in range(count):
            files.move_data_files(
                df.sparkSession,
                f"{staging_dir}/delivery={index}",
                f"{input_dir}/{index}-{{}}".format,
            )
            yield stream_parquet(df.sparkSession, input_dir, df.schema.toDDL())
