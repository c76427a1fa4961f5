"""Run NumPy on rows of packed arrays, which transfer from the JVM to Python far faster than one row per tick."""

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_OUTPUT_BATCH_BYTES = 2 * 1024 * 1024
_MAX_BUFFERED_ROWS = 250_000

# Equal-length output columns, keyed by name. Timestamps are epoch microseconds and dates are epoch days.
Columns = Mapping[str, np.ndarray | pa.Array | list]
# (series, columns) pairs, where columns is None if there is no output.
Results = Iterator[tuple[str, Columns | None]]


def pack_within_partitions(
    df: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Group rows by ``keys`` and collect ``value_cols`` into aligned arrays, without a shuffle.

    Each task buffers a bounded number of rows, so a key may appear in several output rows.
    """
    types = dict(df.dtypes)
    fields = [
        *(f"{name} {types[name]}" for name in keys),
        *(f"{name} array<{types[name]}>" for name in value_cols),
    ]

    def pack(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        groups = pa.Table.from_batches(batches).group_by(list(keys), use_threads=False)
        packed = groups.aggregate([(name, "list") for name in value_cols])
        return (
            packed.rename_columns({f"{name}_list": name for name in value_cols})
            .select([*keys, *value_cols])
            .to_batches()
        )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_rows = [], 0
        for batch in batches:
            buffer.append(batch)
            buffered_rows += len(batch)
            if buffered_rows >= _MAX_BUFFERED_ROWS:
                yield from pack(buffer)
                buffer, buffered_rows = [], 0
        if buffer:
            yield from pack(buffer)

    return df.select(*keys, *value_cols).mapInArrow(pack_partition, ", ".join(fields))


def flat_map_rows(
    packed: DataFrame, func: Callable[[dict], Columns | None], schema: str
) -> DataFrame:
    """Map each row of ``packed`` to zero or more rows of the same series.

    ``func`` receives the row as a dict, with array columns as NumPy arrays. The output has ``series`` followed by the
    columns in ``schema``.
    """
    return flat_map_partitions(
        packed, lambda rows: ((row["series"], func(row)) for row in rows), schema
    )


def flat_map_partitions(
    packed: DataFrame, func: Callable[[Iterator[dict]], Results], schema: str
) -> DataFrame:
    """Like ``flat_map_rows``, but ``func`` iterates over a partition's rows, so it can process several at once."""
    spark_schema = StructType.fromDDL(f"series string, {schema}")
    arrow_schema = to_arrow_schema(spark_schema)

    def to_record_batch(series: str, columns: Columns) -> pa.RecordBatch:
        arrays = [
            _to_arrow_array(columns[field.name], field.type)
            for field in list(arrow_schema)[1:]
        ]
        series_array = pa.repeat(pa.scalar(series, pa.string()), len(arrays[0]))
        return pa.record_batch([series_array, *arrays], schema=arrow_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for series, columns in func(_iter_rows(batches)):
            if columns is not None:
                buffer.append(to_record_batch(series, columns))
                buffered_bytes += buffer[-1].get_total_buffer_size()
            if buffered_bytes >= _OUTPUT_BATCH_BYTES:
                yield pa.concat_batches(buffer)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.concat_batches(buffer)

    return packed.mapInArrow(process_partition, spark_schema)


def build_columns(**columns: object) -> Columns:
    """Build output columns from equal-length sequences and scalars, broadcasting the scalars to match."""
    return dict(
        zip(columns, np.broadcast_arrays(*map(np.atleast_1d, columns.values())))
    )


def nan_to_null(values: np.ndarray) -> pa.Array:
    """Convert ``values`` to an Arrow array, replacing NaN with null."""
    return pa.array(values, from_pandas=True)


def array_column(matrix: np.ndarray) -> pa.Array:
    """Convert ``matrix`` to an Arrow list array with one list per row."""
    offsets = pa.array(np.arange(len(matrix) + 1) * matrix.shape[1], pa.int32())
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        names = batch.schema.names
        for values in zip(*map(_column_values, batch.columns)):
            yield dict(zip(names, values))


def _column_values(column: pa.Array) -> list:
    if not pa.types.is_list(column.type):
        return column.to_pylist()
    values = column.values
    flat = (
        values.view(pa.int64()) if pa.types.is_timestamp(values.type) else values
    ).to_numpy(zero_copy_only=False)
    offsets = column.offsets.to_numpy()
    return [flat[start:stop] for start, stop in zip(offsets[:-1], offsets[1:])]


def _to_arrow_array(
    values: np.ndarray | pa.Array | list, arrow_type: pa.DataType
) -> pa.Array:
    return (
        values.cast(arrow_type)
        if isinstance(values, pa.Array)
        else pa.array(values, arrow_type)
    )
