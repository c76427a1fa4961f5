"""Helpers for loading and comparing results. All pandas DataFrames use naive UTC timestamps."""

import io
from collections import Counter
from contextlib import contextmanager, redirect_stdout, suppress
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError

from rateloom.operators.blocks import BLOCK_ROWS_SETTING
from rateloom.schemas import INPUT_TABLES, TICKS_SCHEMA
from rateloom.streaming.runner import Run

# The small sample uses the defaults. The edge-case tables use a tiny block size so longer series span several blocks.
DATA_SETTINGS = {"small": {}, "awkward": {BLOCK_ROWS_SETTING: "20"}}


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


@contextmanager
def settings(spark, values):
    previous = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def row_traffic(spark):
    """Yield a counter, filled on exit, of the rows ``read``, ``shuffled`` and ``written`` by stages in the context."""
    context = spark.sparkContext._jsc.sc()
    row_counts = Counter()

    def get_next_stage_id() -> int:
        context.listenerBus().waitUntilEmpty()
        return context.dagScheduler().nextStageId()

    first_stage_id = get_next_stage_id()
    yield row_counts
    for stage_id in range(first_stage_id, get_next_stage_id()):
        # Spark may already have evicted skipped stages from the status store.
        with suppress(Py4JJavaError):
            stage = context.statusStore().lastStageAttempt(stage_id)
            row_counts.update(read=stage.inputRecords(), written=stage.outputRecords())
            row_counts.update(shuffled=stage.shuffleWriteRecords())


def delete_last_commit(runner: Run) -> None:
    """Delete each checkpoint's last commit to simulate a crash between the sink write and the batch commit."""
    for commits_dir in Path(runner.checkpoints).glob("*/commits"):
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def make_ticks(spark, rows):
    """Create a ticks DataFrame from ``(series, epoch_seconds, rate)`` tuples."""
    return spark.createDataFrame(
        [(s, datetime.fromtimestamp(t, UTC), float(r)) for s, t, r in rows],
        TICKS_SCHEMA,
    )


def to_pandas(data) -> pd.DataFrame:
    """Convert a Spark DataFrame or an Arrow table to pandas."""
    table = data if isinstance(data, pa.Table) else data.toArrow()
    naive_columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return pa.table(naive_columns, names=table.column_names).to_pandas()


def physical_plan(df) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def read_table_as_pandas(data_dir: str, name: str) -> pd.DataFrame:
    return to_pandas(pq.read_table(f"{data_dir}/{name}.parquet"))


def run_sql(data_dir: str, sql: str) -> pd.DataFrame:
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return to_pandas(connection.sql(sql).to_arrow_table())


def assert_same_rows(actual, expected, rtol=1e-9, atol=0.0):
    """Assert equal columns and rows, ignoring row order.

    Floats are compared within the tolerance. Nulls must match exactly, as must zeros unless ``atol`` is set.
    """
    actual, expected = (
        df if isinstance(df, pd.DataFrame) else to_pandas(df)
        for df in (actual, expected)
    )
    assert list(actual.columns) == list(expected.columns)
    assert len(actual) == len(expected)
    float_cols = [name for name in actual if actual[name].dtype.kind == "f"]
    actual, expected = _sort_rows(actual, float_cols), _sort_rows(expected, float_cols)
    for name in actual:
        if name in float_cols:
            np.testing.assert_allclose(
                actual[name], expected[name].astype(float), rtol, atol, err_msg=name
            )
        else:
            np.testing.assert_array_equal(
                actual[name].to_numpy(), expected[name].to_numpy(), err_msg=name
            )


def _sort_rows(df: pd.DataFrame, float_cols: list[str]) -> pd.DataFrame:
    other_cols = [name for name in df if name not in float_cols]
    df = df.reset_index(drop=True)
    df = df.assign(
        **{
            name: df[name].map(_as_text)
            for name in other_cols
            if df[name].dtype == object
        }
    )
    sort_keys = df.assign(
        **{name: df[name].astype(np.float32) for name in float_cols if name != "rate"}
    )
    sort_keys = sort_keys.join(df[float_cols].add_suffix("_in_full"))
    return df.loc[
        sort_keys.sort_values(
            [*other_cols, *(name for name in sort_keys if name not in other_cols)]
        ).index
    ]


def _as_text(value) -> str:
    return repr(value.tolist() if isinstance(value, np.ndarray) else value)


def assert_rows(actual, expected_rows: list[tuple], **tolerances):
    """Like ``assert_same_rows``, but takes the expected rows as tuples in the result's column order."""
    actual = actual if isinstance(actual, pd.DataFrame) else to_pandas(actual)
    assert expected_rows
    assert_same_rows(
        actual, pd.DataFrame(expected_rows, columns=actual.columns), **tolerances
    )


def assert_near_rank(values, estimate, quantile: float, slack: float):
    """Assert that ``estimate`` is in ``values``, at a rank within ``slack * n + 1`` of ``quantile * n``."""
    values = np.asarray(values)
    min_rank = np.sum(values < estimate) + 1
    max_rank = np.sum(values <= estimate)
    n = len(values)
    assert min_rank <= max_rank
    assert min_rank - slack * n - 1 <= quantile * n <= max_rank + slack * n + 1
