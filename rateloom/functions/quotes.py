"""Parse and serialize the feed's JSON quote format.

``{"time": {"updated": "Mar 1, 2024 00:05:00 UTC"}, "bpi": {"USD": {"description": "Dollar", "rate_float": 3140.25}}}``
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rateloom.functions.clock import format_utc
from rateloom.functions.expressions import map_lookup, evaluate_once
from rateloom.functions.json_text import to_json_string, parse_json_object, text_value

# Fixed offsets by time zone abbreviation: UTC, North America (per RFC 2822), Europe and the major Asian markets.
# Timestamps in any other zone are treated as invalid, since abbreviations such as IST are ambiguous.
ZONE_OFFSETS = {
    **{"UTC": "+00:00", "GMT": "+00:00"},
    **{"EST": "-05:00", "EDT": "-04:00", "CST": "-06:00", "CDT": "-05:00"},
    **{"MST": "-07:00", "MDT": "-06:00", "PST": "-08:00", "PDT": "-07:00"},
    **{
        "WET": "+00:00",
        "WEST": "+01:00",
        "CET": "+01:00",
        "CEST": "+02:00",
        "EET": "+02:00",
        "EEST": "+03:00",
    },
    **{"HKT": "+08:00", "SGT": "+08:00", "JST": "+09:00", "KST": "+09:00"},
}

_FEED_TIME_PATTERN = (
    r"\A[A-Za-z]{3} \d\d?, (?!0000)\d{4} \d\d?:\d\d?:\d\d? [A-Z]{3,4}\z"
)


def is_finite(rate: Column) -> Column:
    """Return false for NaN and infinities, and null for null. Both comparisons support Parquet predicate pushdown."""
    return (rate > float("-inf")) & (rate < float("inf"))


def decode_payload(payload: Column) -> Column:
    """Decode a binary payload as UTF-8, returning null if it is invalid."""
    return F.try_validate_utf8(payload.cast("string"))


def parse_feed_time(updated: Column) -> Column:
    """The instant named by text such as ``Mar 1, 2024 00:05:00 UTC``; null unless that is a real date and time."""
    offset = map_lookup(ZONE_OFFSETS, F.substring_index(updated, " ", -1))
    local_time = F.substring_index(updated, " ", 4)
    ts = F.try_to_timestamp(F.concat(local_time, offset), F.lit("MMM d, yyyy H:m:sXXX"))
    return F.when(updated.rlike(_FEED_TIME_PATTERN), ts)


def format_feed_time(ts: Column | str) -> Column:
    return F.concat(format_utc(ts, "MMM d, yyyy"), F.lit(" UTC"))


def parse_quote(text: Column, include_descriptions: bool = False) -> Column:
    """Parse ``text`` into ``struct<well_formed, updated, ts, entries: array<struct<series, rate>>>``.

    A quote is well formed if it is a single JSON object in which ``time``, ``bpi`` and the entries of ``bpi`` are
    objects and each ``rate_float`` is a number, wherever they are present and not null. For malformed quotes, the
    other fields are null. If ``include_descriptions`` is true, each entry also has a ``description`` field.
    """
    entry_fields = (
        "rate_float: double, description: variant"
        if include_descriptions
        else "rate_float: double"
    )
    fields = f"time: struct<updated: string>, bpi: map<string, struct<{entry_fields}>>"
    empty_entries = F.array().cast(
        f"array<struct<key: string, value: struct<{entry_fields}>>>"
    )

    def to_entry_struct(entry: Column) -> Column:
        extra_fields = (
            [text_value(entry.value.description).alias("description")]
            if include_descriptions
            else []
        )
        return F.struct(
            entry.key.alias("series"),
            entry.value.rate_float.alias("rate"),
            *extra_fields,
        )

    def to_quote_struct(quote: Column) -> Column:
        entries = evaluate_once(
            F.coalesce(F.map_entries(quote.bpi), empty_entries), _deduplicate_keys
        )
        return F.struct(
            quote.isNotNull().alias("well_formed"),
            quote.time.updated.alias("updated"),
            parse_feed_time(quote.time.updated).alias("ts"),
            F.when(quote.isNotNull(), F.transform(entries, to_entry_struct)).alias(
                "entries"
            ),
        )

    return evaluate_once(parse_json_object(text, fields), to_quote_struct)


def extract_updated_text(json_text: Column) -> Column:
    """Extract the raw, unvalidated ``time.updated`` from any JSON value, or null if it is missing or not a string."""
    return evaluate_once(
        F.from_json(json_text, "time struct<updated: variant>").time.updated, text_value
    )


def encode_quote(series: Column, updated: Column, rate: Column) -> Column:
    """Serialize one series' quote as a JSON line. Expects a finite ``rate`` and a time from ``format_feed_time``."""
    time = F.concat(F.lit('"time":{"updated":"'), updated, F.lit('"}'))
    bpi = F.concat(
        F.lit('"bpi":{'),
        to_json_string(series),
        F.lit(':{"rate_float":'),
        rate.cast("string"),
        F.lit("}}"),
    )
    return F.concat(F.lit("{"), time, F.lit(","), bpi, F.lit("}"))


def _deduplicate_keys(entries: Column) -> Column:
    """Deduplicate map entries by key, keeping the last occurrence as most JSON parsers do."""

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return ~F.array_contains(
            F.slice(entries.key, index + 2, F.size(entries)), entry.key
        )

    has_unique_keys = F.size(F.array_distinct(entries.key)) == F.size(entries)
    return F.when(has_unique_keys, entries).otherwise(
        F.filter(entries, is_last_occurrence)
    )
