"""Corpus table schemas, materialization of intermediate results, and bounded deterministic sampling."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rateloom.session import default_settings, materialize
from rateloom.sources.inputs import read_parquet, table_path

CORPUS_TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

# Shuffle files are not needed once a result is materialized, but by default Spark keeps them until garbage collection.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_UNIFORM_RESOLUTION = 2**53


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_parquet(spark, table_path(data_dir, name), CORPUS_TABLES[name])


def stored(rows: DataFrame) -> DataFrame:
    """Write ``rows`` under ``spark.checkpoint.dir``, where they outlive any executor, and free their shuffle files."""
    with default_settings(rows.sparkSession, SHUFFLE_CLEANUP_CONF):
        return materialize(rows)


def deterministic_uniform(key: str, seed: int) -> Column:
    """Return a uniform value in [0, 1) that depends only on the key and seed, so it is stable across task retries."""
    return (
        F.pmod(F.xxhash64(F.lit(seed), key), F.lit(_UNIFORM_RESOLUTION))
        / _UNIFORM_RESOLUTION
    )


def sample_by_key(rows: DataFrame, key: str, size: int) -> DataFrame:
    """Return all rows for a hash-based sample of at most ``size`` non-null keys.

    Only the keys are shuffled. The sampled keys are broadcast, so wide rows are filtered without a shuffle.
    """
    keys = rows.select(key).dropna().distinct()
    random_value = deterministic_uniform(key, seed=0)
    # Without this prefilter, every task would send its local top keys to the single task that applies the limit.
    candidate_keys = keys.filter(random_value * keys.count() < 2 * size + 100)
    return rows.join(
        F.broadcast(candidate_keys.orderBy(random_value, key).limit(size)),
        key,
        "left_semi",
    )
