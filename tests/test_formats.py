"""Tests for parsing and serializing quotes and log lines. All malformed inputs are synthetic."""

import gzip
import json
from datetime import date

from pyspark.sql import functions as F

from rateloom.functions.clock import coerce_timestamp
from rateloom.functions.json_text import json_schema_signature
from rateloom.functions.quotes import parse_feed_time
from rateloom.operators import normalize
from rateloom.plans.normalize import export_quotes
from rateloom.queries import quotes
from rateloom.queries.common import read_stored_ticks
from rateloom.sources import lake
from tests import awkward
from tests import brute_force as brute
from tests.helpers import assert_rows, assert_same_rows, to_pandas, utc


def make_lines_df(spark, values):
    return spark.createDataFrame([(value,) for value in values], "line_text string")


def make_quote_json(bpi: str) -> str:
    return f'{{"time": {{"updated": "Mar 1, 2024 00:05:00 UTC"}}, "bpi": {bpi}}}'


def test_parse_feed_time(spark):
    seconds = F.unix_seconds(parse_feed_time(F.col("line_text")))
    parsed = make_lines_df(
        spark, [*awkward.VALID_TIMESTAMPS, *awkward.INVALID_TIMESTAMPS]
    ).select("line_text", seconds)
    expected = {
        text: instant.timestamp() for text, instant in awkward.VALID_TIMESTAMPS.items()
    }
    assert dict(parsed.collect()) == expected | dict.fromkeys(
        awkward.INVALID_TIMESTAMPS
    )


def test_well_formed_requires_single_json_object_with_valid_types(spark):
    invalid_number_quotes = [
        make_quote_json(f'{{"USD": {{"rate_float": {number}}}}}')
        for number in ("NaN", "01")
    ]
    malformed = (*awkward.MALFORMED_QUOTES, *invalid_number_quotes, '{"a": 1,}', None)
    parsed = normalize.parse_quotes(
        make_lines_df(spark, [*malformed, *awkward.INCOMPLETE_QUOTES]), "line_text"
    )
    expected = dict.fromkeys(malformed, False) | dict.fromkeys(
        awkward.INCOMPLETE_QUOTES, True
    )
    assert dict(parsed.select("line_text", "well_formed").collect()) == expected


def test_non_finite_rate_rejects_only_that_entry(spark):
    bpi = '{"A": {"rate_float": 1e999}, "B": {"rate_float": 1}}'
    parsed = normalize.parse_quotes(
        make_lines_df(spark, [make_quote_json(bpi)]), "line_text"
    )
    assert_rows(normalize.extract_ticks(parsed).drop("ts"), [("B", 1.0)])
    assert_rows(normalize.extract_rejects(parsed, keep=[]), [("A", "missing_rate")])


def test_duplicate_json_key_keeps_last_value(spark):
    bpi = '{"A": {"rate_float": 1}, "B": {"rate_float": 2}, "A": {"rate_float": 3}}'
    parsed = normalize.parse_quotes(
        make_lines_df(spark, [make_quote_json(bpi)]), "line_text"
    )
    assert_rows(normalize.extract_ticks(parsed).drop("ts"), [("A", 3.0), ("B", 2.0)])
    assert_rows(
        normalize.extract_ticks(parsed, currencies=["B"]).drop("ts"), [("B", 2.0)]
    )


def test_encoded_quotes_are_single_line_json(spark, data_dir):
    encoded = to_pandas(quotes.encode_quotes(spark, data_dir))
    assert_same_rows(
        encoded[["series", "ts", "rate"]],
        brute.read_valid_ticks(data_dir, "ticks").drop_duplicates(),
        rtol=0,
    )
    for row in encoded.itertuples():
        assert row.updated == f"{row.ts:%b} {row.ts.day}, {row.ts:%Y %H:%M:%S} UTC"
        assert len(row.quote_line.splitlines()) == 1
        expected_quote = {
            "time": {"updated": row.updated},
            "bpi": {row.series: {"rate_float": row.rate}},
        }
        assert json.loads(row.quote_line) == expected_quote


def test_exported_quotes_round_trip(spark, awkward_dir, tmp_path):
    ticks = read_stored_ticks(spark, awkward_dir)
    export_quotes(ticks, f"{tmp_path}/quotes")
    replayed = normalize.extract_ticks(
        normalize.parse_quotes(
            lake.read_lines(spark, f"{tmp_path}/quotes"), "line_text"
        )
    )
    assert_same_rows(replayed, ticks.distinct(), rtol=0)


def test_export_is_gzip_compressed_by_default(spark, small_dir, tmp_path):
    ticks = read_stored_ticks(spark, small_dir)
    lines = sorted(to_pandas(export_quotes(ticks, f"{tmp_path}/packed")).quote_line)
    export_quotes(ticks, f"{tmp_path}/plain", compression="none")
    compressed, uncompressed = (
        [path.read_bytes() for path in tmp_path.glob(f"{name}/part-*")]
        for name in ("packed", "plain")
    )
    assert sum(map(len, compressed)) < sum(map(len, uncompressed)) / 5
    assert (
        sorted(b"".join(map(gzip.decompress, compressed)).decode().splitlines())
        == lines
    )
    assert sorted(b"".join(uncompressed).decode().splitlines()) == lines


def test_export_returns_incomplete_ticks_deduplicated(spark, tmp_path):
    ts = utc("2024-01-05 07:03:00")
    rows = [
        ("A", ts, 1.0),
        (None, ts, 1.0),
        ("A", None, 1.0),
        ("A", ts, None),
        ("A", ts, float("nan")),
    ]
    ticks = spark.createDataFrame(rows * 2, "series string, ts timestamp, rate double")
    assert_same_rows(
        export_quotes(ticks, f"{tmp_path}/quotes").select(*ticks.columns),
        ticks.distinct(),
    )


def test_log_lines_round_trip(spark, data_dir):
    parsed = normalize.parse_log_lines(quotes.format_tick_line(spark, data_dir)).where(
        F.col("reason").isNull()
    )
    assert_same_rows(
        parsed.select("series", "ts", "rate"),
        brute.read_valid_ticks(data_dir, "ticks"),
        rtol=0,
    )


def test_log_lines_must_match_format_exactly(spark):
    valid_rates_by_line = {
        f"2024-01-01 00:00:00\t{text}": rate
        for text, rate in awkward.VALID_LOG_RATES.items()
    }
    parsed = normalize.parse_log_lines(
        make_lines_df(spark, [*valid_rates_by_line, *awkward.INVALID_LOG_LINES])
    )
    assert (
        dict(
            parsed.where(F.col("reason").isNull()).select("line_text", "rate").collect()
        )
        == valid_rates_by_line
    )


def test_rejects_json_injection_into_parser_envelope(spark):
    valid_quote = make_quote_json('{"USD": {"rate_float": 1}}')
    injection_df = make_lines_df(
        spark,
        [
            '{}],"items":[' + valid_quote,
            '{}],"items":[{},' + valid_quote,
            valid_quote + ',{}],"other":[0',
        ],
    )
    assert (
        normalize.parse_quotes(injection_df, "line_text").where("well_formed").isEmpty()
    )
    assert (
        normalize.with_json_flag(injection_df, "line_text").where("is_json").isEmpty()
    )


def test_schema_signature_is_independent_of_currencies(spark):
    bpi_payloads = [
        '{"A": {"rate_float": 1.5}}',
        '{"B": {"rate_float": 22.25}, "C": {"rate_float": 0.5}}',
        '{"A": {}}',
        "[]",
    ]
    first_signature, second_signature, *other_signatures = (
        spark.range(1)
        .select(
            *(
                json_schema_signature(F.lit(make_quote_json(bpi)), "bpi")
                for bpi in bpi_payloads
            )
        )
        .first()
    )
    assert (
        first_signature == second_signature
        and len({first_signature, *other_signatures}) == 3
    )


def test_time_zone_abbreviations_are_converted_to_utc(spark):
    hours_behind_utc = {"EST": 5, "PDT": 7, "CEST": -2, "JST": -9, "IST": None}
    epoch_hours = (
        F.unix_seconds(parse_feed_time(F.lit(f"Jan 1, 1970 00:00:00 {zone}"))) / 3_600
        for zone in hours_behind_utc
    )
    assert list(spark.range(1).select(*epoch_hours).first()) == list(
        hours_behind_utc.values()
    )


def test_dates_datetimes_and_strings_are_coerced_to_utc_timestamps(spark):
    seconds_after_midnight = [
        (date(2024, 3, 10), 0),
        ("2024-03-10", 0),
        ("2024-03-10 02:30:00", 9_000),
        ("2024-03-10T02:30", 9_000),
        ("2024-03-10T02:30:00.25", 9_000.25),
        ("2024-03-10T02:30:00Z", 9_000),
        ("2024-03-10T03:30:00+01:00", 9_000),
        (utc("2024-03-10 02:30:00.5"), 9_000.5),
        (F.lit("2024-03-10 02:30:00").cast("timestamp_ntz"), 9_000),
        ("junk", None),
    ]
    epoch_seconds = (
        coerce_timestamp(F.lit(value)).cast("double")
        for value, _ in seconds_after_midnight
    )
    row = (
        spark.range(1)
        .select(*(seconds - utc("2024-03-10").timestamp() for seconds in epoch_seconds))
        .first()
    )
    assert list(row) == [expected for _, expected in seconds_after_midnight]
