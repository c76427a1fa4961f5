"""Jobs that move quotes and ticks between the raw data lake, tick logs and typed tables."""

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rateloom.functions.quotes import is_finite
from rateloom.operators import normalize
from rateloom.operators.blocks import Block, split_series
from rateloom.operators.packed import Columns
from rateloom.schemas import TICK_KEY
from rateloom.session import cached, materialize
from rateloom.sources import lake, tick_log
from rateloom.sources.inputs import read_parquet
from rateloom.sources.tables import tick_table, write_parquet

logger = logging.getLogger(__name__)

RELATIONAL_TABLES = {
    "quotes": "line_id bigint, ts timestamp",
    "rates": "line_id bigint, series string, rate double",
    "currencies": "series string, description string",
}


class IntegrityError(ValueError):
    """Raised when stored tables violate a primary key or foreign key constraint."""


def normalize_lake(
    spark: SparkSession,
    lake_path: str,
    table_path: str,
    quarantine_path: str,
    currencies: Sequence[str] | None = None,
) -> dict[str, int]:
    """Rebuild the tick table from the full lake, optionally only for ``currencies``. Return reject counts by reason."""
    with cached(parse_lines(lake.read_lines(spark, lake_path))) as quotes:
        ticks = normalize.extract_ticks(quotes, currencies=currencies)
        tick_table(spark, table_path).replace(normalize.with_calendar_columns(ticks))
        return write_quarantine(
            normalize.extract_rejects(quotes, keep=["line_text"]), quarantine_path
        )


def summarize_lake(spark: SparkSession, lake_path: str) -> DataFrame:
    """Return the line, valid quote and tick counts and the timestamp range of each hourly lake partition."""
    quotes = normalize.parse_quotes(lake.read_lake(spark, lake_path), "line_text")
    return quotes.groupBy(F.col("landed_hour").alias("hour_start")).agg(
        F.count("*").alias("n_lines"),
        F.count("ts").alias("n_good"),
        F.sum(normalize.tick_count()).alias("n_ticks"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def quarantine_lines(lake_lines: DataFrame, quarantine_path: str) -> dict[str, int]:
    """Quarantine invalid lake lines, and invalid entries within lines, with their IDs. Return the counts by reason."""
    rejects = normalize.extract_rejects(
        parse_lines(lake_lines), keep=["line_id", "line_text"]
    )
    return write_quarantine(
        rejects.select("line_id", "series", "reason", "line_text"), quarantine_path
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse lake lines, keeping ``line_text`` only for rows with errors so that the result is cheap to cache."""
    quotes = normalize.parse_quotes(lines, "line_text").drop("updated")
    return quotes.withColumn(
        "line_text",
        F.when(normalize.quote_outcome() != normalize.OK, F.col("line_text")),
    )


def write_quarantine(rejects: DataFrame, quarantine_path: str) -> dict[str, int]:
    """Overwrite the quarantine table and return its row counts by ``reason``, collected during the write."""
    observation = Observation()
    metrics = (
        F.count_if(F.col("reason") == reason).alias(reason)
        for reason in normalize.REASONS
    )
    write_parquet(rejects.observe(observation, *metrics), quarantine_path)
    counts = {reason: n for reason, n in observation.get.items() if n}
    logger.info("Set aside %s in %s", counts or "nothing", quarantine_path)
    return counts


def write_relational(lake_lines: DataFrame, root: str) -> None:
    """Write the lake's ticks in third normal form as quotes, rates and currencies tables, then validate them."""
    quotes = normalize.parse_quotes(lake_lines, "line_text", descriptions=True)
    with cached(
        normalize.extract_ticks(quotes, keep=["line_id", "description"])
    ) as ticks:
        description_struct = F.when(
            F.col("description").isNotNull(), F.struct("ts", "line_id", "description")
        )
        currencies = ticks.groupBy("series").agg(
            F.max(description_struct).description.alias("description")
        )
        write_parquet(ticks.select("line_id", "series", "rate"), f"{root}/rates")
        write_parquet(ticks.select("line_id", "ts").distinct(), f"{root}/quotes")
        write_parquet(currencies, f"{root}/currencies")
    validate_relational(lake_lines.sparkSession, root)


def validate_relational(spark: SparkSession, root: str) -> None:
    """Raise ``IntegrityError`` unless all keys are unique and every rate references an existing quote and currency."""
    quotes, rates, currencies = _read_relational_tables(spark, root)

    def find_key_violations(parents: DataFrame, key: str) -> DataFrame:
        all_keys = parents.select(key, F.lit(1).alias("parents")).union(
            rates.select(key, F.lit(0))
        )
        return (
            all_keys.groupBy(key)
            .agg(F.sum("parents").alias("parents"))
            .filter(F.col("parents") != 1)
        )

    checks = {
        "a quote is missing or repeated": find_key_violations(quotes, "line_id"),
        "a currency is missing or repeated": find_key_violations(currencies, "series"),
        "a rate is repeated": rates.groupBy("line_id", "series")
        .count()
        .filter(F.col("count") > 1),
    }
    failures = reduce(
        DataFrame.union,
        (violations.select(F.lit(message)) for message, violations in checks.items()),
    )
    if messages := sorted(message for (message,) in failures.distinct().collect()):
        raise IntegrityError(f"In {root}: {'; '.join(messages)}.")


def read_relational(spark: SparkSession, root: str) -> DataFrame:
    """Read the quotes, rates and currencies tables and join them into one row per tick."""
    quotes, rates, currencies = _read_relational_tables(spark, root)
    return (
        rates.join(quotes, "line_id")
        .join(currencies, "series")
        .select("line_id", *TICK_KEY, "description")
    )


def log_ticks(
    responses: DataFrame, logs_path: str, currencies: Sequence[str] = ("USD",)
) -> None:
    """Append the timestamp and rate of each successful response to the logs of the given currencies."""
    quotes = normalize.parse_quotes(
        normalize.filter_successful_responses(responses), "body"
    )
    tick_log.append_ticks(
        normalize.extract_ticks(quotes, currencies=currencies), logs_path
    )


def import_logs(
    spark: SparkSession,
    logs_path: str,
    table_path: str,
    quarantine_path: str,
    series: str | None = None,
) -> dict[str, int]:
    """Overwrite a tick table with the valid log lines. Return reject counts by reason.

    If ``series`` is given, ``logs_path`` points to the single log for that series.
    """
    raw_lines = tick_log.read_lines(spark, logs_path, series)
    with cached(normalize.parse_log_lines(raw_lines).drop("time_text")) as lines:
        is_valid = F.col("reason").isNull()
        tick_table(spark, table_path).replace(
            normalize.with_calendar_columns(lines.filter(is_valid))
        )
        return write_quarantine(
            lines.filter(~is_valid).select("series", "reason", "line_text"),
            quarantine_path,
        )


def export_quotes(ticks: DataFrame, path: str, compression: str = "gzip") -> DataFrame:
    """Write each distinct tick as a single-line quote for replay. Return the ticks with their encoded lines.

    A line is over ten times the size of a stored tick and nearly identical to adjacent lines, so the files are
    compressed unless ``compression`` is ``"none"``. The lake readers accept both compressed and uncompressed files.
    """
    quotes = normalize.encode_quotes(
        materialize(_deduplicate_and_sort(ticks.select(*TICK_KEY)))
    )
    quotes.select("quote_line").write.mode("overwrite").text(
        path, compression=compression
    )
    return quotes


def _deduplicate_and_sort(ticks: DataFrame) -> DataFrame:
    """Deduplicate ticks and cluster them by series in time order, which compresses far better than unsorted rows."""

    def select_core_rows(block: Block) -> Columns:
        # Adding zero normalizes -0.0 to 0.0, regardless of which one deduplication kept.
        return {"ts": block["ts"][block.own], "rate": block["rate"][block.own] + 0.0}

    sorted_ticks = split_series(ticks, distinct=True).map(
        select_core_rows, "ts timestamp, rate double"
    )
    invalid_ticks = ticks.filter(
        F.col("ts").isNull() | F.col("rate").isNull() | ~is_finite(F.col("rate"))
    )
    return sorted_ticks.unionByName(invalid_ticks.distinct())


def _read_relational_tables(spark: SparkSession, root: str) -> list[DataFrame]:
    return [
        read_parquet(spark, f"{root}/{name}", schema)
        for name, schema in RELATIONAL_TABLES.items()
    ]
