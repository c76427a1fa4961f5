"""Parse raw quotes and log lines into typed ticks, recording a rejection reason for invalid input."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rateloom.functions.clock import calendar_parts
from rateloom.functions.json_text import is_json, to_single_line
from rateloom.functions.log_lines import parse_log_line
from rateloom.functions.quotes import (
    encode_quote,
    format_feed_time,
    is_finite,
    parse_quote,
    decode_payload,
)
from rateloom.schemas import TICK_KEY

MALFORMED_JSON = "malformed_json"
MALFORMED_LINE = "malformed_line"
BAD_TIMESTAMP = "bad_timestamp"
MISSING_RATE = "missing_rate"
REASONS = (MALFORMED_JSON, MALFORMED_LINE, BAD_TIMESTAMP, MISSING_RATE)
OK = "ok"


def filter_finite_ticks(ticks: DataFrame) -> DataFrame:
    """Keep rows with a finite rate. Every tick operator expects its input to have passed this filter."""
    return ticks.filter(is_finite(F.col("rate")))


def filter_successful_responses(responses: DataFrame) -> DataFrame:
    return responses.filter(F.col("status") == 200)


def with_json_flag(df: DataFrame, column: str) -> DataFrame:
    """Add ``is_json``. As in ``parse_quotes``, a generator stops predicate pushdown from duplicating the parse."""
    return df.withColumn("is_json", F.explode(F.array(is_json(F.col(column)))))


def lake_lines(responses: DataFrame) -> DataFrame:
    """Convert each successful response with any valid JSON body to one row of ``landed_at`` and ``line_text``."""
    return validated_to_lake_lines(
        with_json_flag(filter_successful_responses(responses), "body")
    )


def validated_to_lake_lines(validated: DataFrame) -> DataFrame:
    """Like ``lake_lines``, for successful responses already flagged by ``with_json_flag``."""
    line = to_single_line(F.col("body")).alias("line_text")
    return validated.filter("is_json").select(
        F.col("fetched_at").alias("landed_at"), line
    )


def with_calendar_columns(ticks: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Add calendar columns and project ticks to the schema of the stored tick table."""
    return ticks.withColumns(calendar_parts("ts")).select(
        *keep, "series", "ts", "date", "month", "day", "hour", "rate"
    )


def parse_quotes(
    df: DataFrame, text: Column | str, descriptions: bool = False
) -> DataFrame:
    """Add ``well_formed``, ``updated``, ``ts`` and ``entries`` from the quote in ``text``.

    The fields are produced by a generator to block predicate pushdown. Spark would otherwise push down each later
    filter with its own copy of the parse expression.
    """
    text = F.col(text) if isinstance(text, str) else text
    return df.select("*", F.inline(F.array(parse_quote(text, descriptions))))


def parse_records(records: DataFrame) -> DataFrame:
    """Apply ``parse_quotes`` to the binary ``payload`` of stream records."""
    return parse_quotes(records, decode_payload(F.col("payload")))


def parse_for_quarantine(records: DataFrame) -> DataFrame:
    """Like ``parse_records``, but keep ``payload`` only for invalid quotes so that the result is cheap to cache."""
    quotes = parse_records(records).drop("updated")
    return quotes.withColumn("payload", F.when(quote_outcome() != OK, F.col("payload")))


def extract_rates(
    quotes: DataFrame, currencies: Sequence[str] | None = None
) -> DataFrame:
    """Explode parsed quotes into one ``series`` and ``rate`` row per entry, optionally filtered to ``currencies``."""
    entries = quotes.select("*", F.inline("entries")).drop("entries")
    return (
        entries
        if currencies is None
        else entries.filter(F.col("series").isin(*currencies))
    )


def extract_ticks(
    quotes: DataFrame, keep: Sequence[str] = (), currencies: Sequence[str] | None = None
) -> DataFrame:
    """Return one tick per entry with a finite rate in quotes with a valid timestamp. Duplicates are kept."""
    return filter_finite_ticks(
        extract_rates(quotes.filter(F.col("ts").isNotNull()), currencies)
    ).select(*keep, *TICK_KEY)


def tick_count() -> Column:
    """Return the number of valid ticks in a parsed quote."""
    valid_entries = F.filter("entries", lambda entry: is_finite(entry.rate))
    return F.when(F.col("ts").isNotNull(), F.size(valid_entries)).otherwise(0)


def quote_outcome() -> Column:
    """Return a parsed quote's first validation error, or ``ok``. A ``missing_rate`` quote keeps its valid ticks."""
    return (
        F.when(~F.col("well_formed"), MALFORMED_JSON)
        .when(F.col("ts").isNull(), BAD_TIMESTAMP)
        .when(tick_count() < F.greatest(F.size("entries"), F.lit(1)), MISSING_RATE)
        .otherwise(OK)
    )


def extract_invalid_quotes(quotes: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Return one row per invalid quote, with its first validation error as ``reason``."""
    return quotes.select(*keep, quote_outcome().alias("reason")).filter(
        F.col("reason") != OK
    )


def extract_rejects(quotes: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Return one row per entry without a valid rate, or one row with a null series if the whole quote is rejected."""
    invalid_quotes = extract_invalid_quotes(quotes, [*keep, "entries"])
    rejected_series = F.filter(
        "entries", lambda entry: entry.rate.isNull() | ~is_finite(entry.rate)
    ).series
    series = F.explode_outer(F.when(F.col("reason") == MISSING_RATE, rejected_series))
    return invalid_quotes.select(*keep, series.alias("series"), "reason")


def decode_quotes(records: DataFrame) -> DataFrame:
    """Decode stream records into typed quotes with entries sorted by series, deduplicated on ``sequence_no``."""
    quotes = parse_records(records)
    decoded = quotes.select(
        "sequence_no",
        "feed",
        "well_formed",
        "ts",
        F.sort_array("entries").alias("rates"),
    )
    return decoded.dropDuplicates(["sequence_no"])


def encode_quotes(ticks: DataFrame) -> DataFrame:
    """Add ``updated`` and ``quote_line``, which is the tick serialized in the feed's format."""
    with_updated = ticks.withColumn("updated", format_feed_time("ts"))
    return with_updated.withColumn(
        "quote_line", encode_quote(F.col("series"), F.col("updated"), F.col("rate"))
    )


def parse_log_lines(lines: DataFrame) -> DataFrame:
    """Add ``time_text``, ``ts`` and ``rate`` from ``line_text``, and a ``reason`` that is null for a valid line."""
    parsed = lines.select("*", F.inline(F.array(parse_log_line(F.col("line_text")))))
    reason = (
        F.when(~F.col("well_formed"), MALFORMED_LINE)
        .when(F.col("ts").isNull(), BAD_TIMESTAMP)
        .when(~is_finite(F.col("rate")), MISSING_RATE)
    )
    return parsed.withColumn("reason", reason).drop("well_formed")
