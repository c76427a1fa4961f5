"""Map-side combiners for streams.

Spark shuffles every row by the stateful operator's key, so a hot series or a heavily duplicated tick would overload
one task. These stateless steps run before the shuffle and drop rows that cannot affect the operator's result.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rateloom.models.arrays import run_start_mask

_TRIM_EVERY_ROWS = 1_000_000


def deduplicate_per_arrow_batch(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keep the first row for each key within each Arrow batch."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(
                {**{name: batch[name] for name in key}, "row": np.arange(len(batch))}
            )
            first_indices = indexed_keys.group_by(
                list(key), use_threads=False
            ).aggregate([("row", "min")])
            yield batch.take(first_indices["row_min"].to_numpy())

    return df.mapInArrow(deduplicate_batches, df.schema)


def latest_ticks_per_partition(ticks: DataFrame, n: int) -> DataFrame:
    """Keep the latest ``n`` distinct ticks per series within each partition, with ``ts`` in epoch microseconds."""

    def take_latest(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        merged = pa.concat_batches(batches)
        keys = [
            column.to_numpy()
            for column in (
                merged["series"].dictionary_encode().indices,
                merged["ts"],
                merged["rate"],
            )
        ]
        indices = np.lexsort(keys[::-1])
        indices = indices[run_start_mask(*(key[indices] for key in keys))]
        series_codes = keys[0][indices]
        return merged.take(
            indices[series_codes != np.append(series_codes, np.full(n, -1))[n:]]
        )

    def trim_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, row_count = [], 0
        for batch in batches:
            buffer.append(batch)
            row_count += len(batch)
            if row_count >= _TRIM_EVERY_ROWS:
                yield take_latest(buffer)
                buffer, row_count = [], 0
        if buffer:
            yield take_latest(buffer)

    epoch_ticks = ticks.select("series", F.unix_micros("ts").alias("ts"), "rate")
    return epoch_ticks.mapInArrow(trim_partition, epoch_ticks.schema)
