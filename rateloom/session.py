"""SparkSession setup, scoped configuration and scratch directories on the cluster's shared storage."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from rateloom import files

# Unlike Spark's default timestamp encoding, this one has min/max statistics, so time filters skip row groups.
PARQUET_SETTINGS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}

BROADCAST_BYTES_SETTING = "spark.rateloom.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

_SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Streams rebuild the same plans every micro-batch. These settings reuse codegen classes and cut planning overhead.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_scratch_scope_dir: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def build_session(
    app_name: str = "rateloom", conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session for the command-line jobs. The library itself works with any session, in any time zone."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**_SESSION_DEFAULTS, **(conf or {})})
        .getOrCreate()
    )


def task_count(spark: SparkSession) -> int:
    """Return the task count for stages that AQE cannot size: stateful operators and CPU-heavy work on small inputs."""
    cores = spark.sparkContext.defaultParallelism
    return (
        cores
        if _is_local(spark)
        else max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
    )


@contextmanager
def default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the ``defaults`` that are not already set on the session."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@contextmanager
def forced_settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the session config with ``values``, restoring the previous settings on exit."""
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
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Keep ``rows`` cached while several outputs are written from them. Lost blocks are recomputed from lineage."""
    with default_settings(
        rows.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *steps: Callable[[], None]) -> None:
    """Run independent write steps concurrently, so that one step's small stages do not leave cores idle."""
    with default_settings(spark, PARQUET_SETTINGS), ThreadPoolExecutor(
        len(steps)
    ) as pool:
        for future in [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]:
            future.result()


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """A new folder under ``spark.checkpoint.dir`` that lasts as long as the application or the ``scratch_scope``."""
    if scope_dir := _scratch_scope_dir.get():
        return f"{scope_dir}/{prefix}-{uuid.uuid4().hex}"
    return files.make_temp_directory(
        spark, _get_checkpoint_dir(spark), f"rateloom-{prefix}"
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch directories on exit, so they do not accumulate in a long-running stream."""
    with files.staging_folder(spark, _get_checkpoint_dir(spark)) as scope_dir:
        token = _scratch_scope_dir.set(scope_dir)
        try:
            yield
        finally:
            _scratch_scope_dir.reset(token)


def materialize(rows: DataFrame) -> DataFrame:
    """Truncate the lineage of ``rows`` by writing them to shared storage, where they survive executor loss."""
    return rows.sparkSession.read.schema(rows.schema).parquet(_write_staging_data(rows))


def materialize_lookup_table(rows: DataFrame) -> DataFrame:
    """Materialize the small side of a join, adding a broadcast hint only if its measured size is within the threshold.

    The table is written uncompressed, so its size on disk bounds its size in memory. Larger tables use a sort-merge
    join. Reading them as a plain scan lets AQE split skewed partitions, which an upstream aggregate would prevent.
    """
    spark = rows.sparkSession
    path = _write_staging_data(
        rows, {"compression": "none", "parquet.enable.dictionary": "false"}
    )
    lookup_df = spark.read.schema(rows.schema).parquet(path)
    broadcast_threshold = int(
        spark.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )
    return lookup_df.hint(
        "broadcast"
        if files.size_in_bytes(spark, path) <= broadcast_threshold
        else "merge"
    )


def _write_staging_data(
    rows: DataFrame, options: Mapping[str, str] | None = None
) -> str:
    path = f"{create_scratch_dir(rows.sparkSession, 'stage')}/rows"
    with default_settings(rows.sparkSession, PARQUET_SETTINGS):
        rows.write.options(**(options or {})).parquet(path)
    return path


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not _is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="rateloom-"))
    return sc.getCheckpointDir()
