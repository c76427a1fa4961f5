"""Data quality checks for feeds and pollers: duplicates, overlaps, missing data, latency and schema drift."""

import json
from collections.abc import Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rateloom.functions.clock import HOUR, MICROS_PER_SECOND, period_start
from rateloom.functions.json_text import json_schema_signature
from rateloom.operators.normalize import (
    with_json_flag,
    filter_successful_responses,
    parse_quotes,
    parse_records,
    extract_ticks,
    tick_count,
)
from rateloom.operators.summaries import quantile_columns
from rateloom.schemas import TICK_KEY
from rateloom.session import materialize_lookup_table

_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    float: "number",
    bool: "boolean",
    type(None): "null",
}
_SKEW_SAMPLE_COUNT = 100


def distinct_ticks(ticks: DataFrame, crowded_rows: int = 1_000_000) -> DataFrame:
    """Deduplicate ticks, adding the number of ``copies`` and the number of distinct rates at the same timestamp.

    Rates are normally counted with a window function. If sampling finds a skewed timestamp with about ``crowded_rows``
    rows or more, which would all go to one task, an aggregation and a join are used instead.
    """
    deduplicated = ticks.groupBy(*TICK_KEY).agg(F.count("*").alias("copies"))
    sample_counts = (
        ticks.sample(min(1.0, _SKEW_SAMPLE_COUNT / crowded_rows), seed=0)
        .groupBy("series", "ts")
        .count()
    )
    if sample_counts.filter(F.col("count") >= _SKEW_SAMPLE_COUNT).isEmpty():
        return deduplicated.withColumn(
            "rates_at_ts", F.count("*").over(Window.partitionBy("series", "ts"))
        )
    rate_counts = deduplicated.groupBy("series", "ts").agg(
        F.count("*").alias("rates_at_ts")
    )
    conflicts = materialize_lookup_table(rate_counts.filter(F.col("rates_at_ts") > 1))
    return deduplicated.join(conflicts, ["series", "ts"], "left").fillna(
        {"rates_at_ts": 1}
    )


def merge_poller_ticks(responses: DataFrame) -> DataFrame:
    """Deduplicate ticks across pollers, adding each tick's first fetch and its response and poller counts."""
    fetch_cols = ("fetched_at", "response_id", "poller")
    ticks = extract_ticks(
        parse_quotes(filter_successful_responses(responses), "body"), keep=fetch_cols
    )
    per_poller = ticks.groupBy(*TICK_KEY, "poller").agg(
        F.min(F.struct(*fetch_cols)).alias("first"), F.count("*").alias("n")
    )
    return per_poller.groupBy(*TICK_KEY).agg(
        F.min("first").fetched_at.alias("first_fetched_at"),
        F.min("first").poller.alias("first_poller"),
        F.sum("n").alias("n_responses"),
        F.count("*").alias("n_pollers"),
    )


def poll_health(responses: DataFrame) -> DataFrame:
    """Count polls by outcome, and distinct update times among valid polls, per feed, poller and hour."""
    is_success = F.col("status") == 200
    polls = parse_quotes(responses, F.when(is_success, F.col("body"))).withColumn(
        "is_good", tick_count() > 0
    )
    return polls.groupBy(
        "feed", "poller", period_start("fetched_at", HOUR).alias("hour_start")
    ).agg(
        F.count("*").alias("n_polls"),
        F.count_if(F.col("status").isNull()).alias("n_timeouts"),
        F.count_if(~is_success).alias("n_refused"),
        F.count_if(is_success & ~F.col("is_good")).alias("n_bad_body"),
        F.count_if("is_good").alias("n_good"),
        F.count_distinct(F.when(F.col("is_good"), F.col("ts"))).alias("n_update_times"),
    )


def reconcile(lake_lines: DataFrame, records: DataFrame) -> DataFrame:
    """Return ticks found only in the lake or only in the stream, with the number of lines or records holding each."""
    lake_ticks = extract_ticks(parse_quotes(lake_lines, "line_text"), keep=["line_id"])
    stream_ticks = extract_ticks(parse_records(records), keep=["sequence_no"])
    combined = lake_ticks.unionByName(stream_ticks, allowMissingColumns=True).distinct()
    counts = combined.groupBy(*TICK_KEY).agg(
        F.count("line_id").alias("lines"), F.count("sequence_no").alias("records")
    )
    return counts.filter(F.least("lines", "records") == 0).select(
        *TICK_KEY,
        F.when(F.col("lines") == 0, "lake").otherwise("stream").alias("missing_from"),
        F.greatest("lines", "records").alias("copies"),
    )


def arrival_delays(live_ticks: DataFrame, accuracy: int = 5_000) -> DataFrame:
    """Summarise tick latency in microseconds per arrival hour. Supports both batch and streaming input."""
    delay = F.unix_micros("arrived_at") - F.unix_micros("ts")
    return live_ticks.groupBy(
        period_start("arrived_at", HOUR).alias("arrival_hour")
    ).agg(
        F.count("*").alias("n"),
        F.count_if(delay > HOUR * MICROS_PER_SECOND).alias("n_over_hour"),
        F.max(delay).alias("max_delay"),
        *quantile_columns(delay, {"p50": 0.5, "p95": 0.95, "p99": 0.99}, accuracy),
    )


def profile_fields(lake_lines: DataFrame) -> DataFrame:
    """Return each field path and JSON type in the lake's objects, with its line count and first and last landing time.

    Currency keys are collapsed to ``bpi.*``, and arrays are not traversed. Lines are first grouped by JSON schema
    signature, so only one example per schema is traversed, regardless of the number of feeds and currencies.
    """

    @F.udf("array<struct<field_path: string, json_type: string>>", useArrow=True)
    def extract_field_types(text: str) -> list[tuple[str, str]]:
        return list(set(_iter_field_types(json.loads(text, parse_int=float))))

    text = F.col("line_text")
    documents = with_json_flag(lake_lines, "line_text").filter("is_json")
    schemas = documents.groupBy(
        F.coalesce(json_schema_signature(text, "bpi"), text)
    ).agg(
        F.any_value(text).alias("specimen"),
        F.count("*").alias("n_lines"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
    )
    fields = schemas.select("*", F.inline(extract_field_types("specimen"))).groupBy(
        "field_path", "json_type"
    )
    return fields.agg(
        F.sum("n_lines").alias("n_lines"),
        F.min("first_landed_at").alias("first_landed_at"),
        F.max("last_landed_at").alias("last_landed_at"),
    )


def _iter_field_types(
    value: object, path: tuple[str, ...] = ()
) -> Iterator[tuple[str, str]]:
    if isinstance(value, dict):
        for key, child in value.items():
            child_path = (*path, "*" if path == ("bpi",) else key)
            yield ".".join(child_path).encode(errors="replace").decode(), _JSON_TYPES[
                type(child)
            ]
            yield from _iter_field_types(child, child_path)
