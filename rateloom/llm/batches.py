"""Helpers for processing Arrow record batches on executors."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Batches = Iterable[pa.RecordBatch]


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Sequence]], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields the ``schema`` columns as lists, NumPy arrays or Arrow arrays."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if batch.num_rows):
            arrays = [
                pa.array(column, field.type)
                for column, field in zip(columns, arrow_schema, strict=True)
            ]
            if len(arrays[0]):
                yield pa.record_batch(arrays, schema=arrow_schema)
        # Python workers are reused, and Arrow's memory pool would otherwise retain this task's memory.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def iter_text_chunks(
    batches: Batches, chunk_bytes: int = 4 * 1024 * 1024
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks of roughly ``chunk_bytes`` of ``text`` to bound memory usage."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for rows in run_slices(np.cumsum(sizes) // chunk_bytes):
            yield batch[rows]


def run_slices(values: np.ndarray) -> list[slice]:
    """Return a slice for each run of consecutive equal values."""
    boundaries = np.flatnonzero(values[1:] != values[:-1]) + 1
    return [
        slice(start, stop)
        for start, stop in pairwise([0, *boundaries.tolist(), len(values)])
        if stop
    ]


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def broadcast_with_worker_cache(
    spark: SparkSession, factory: Callable, data: object
) -> Callable:
    """Broadcast ``data`` and return a getter for ``factory(data)``, built once per worker and cached across tasks."""
    broadcast = spark.sparkContext.broadcast({"data": data})

    def get_or_build():
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(cache["data"])
        return cache["built"]

    return get_or_build
