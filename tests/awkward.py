"""Small input tables that cover edge cases. All rates, quotes and malformed lines are synthetic."""

import json
from datetime import timedelta

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tests.helpers import utc

HISTORY_START = utc("2024-01-31 21:00:00")
LIVE_START = utc("2024-02-29 22:30:00")
EDGE_CASE_SERIES_NAMES = (
    "usd",
    "USD ",
    "Ðé券🪙",
    'say "hi"\\',
    "",
    "a/b=c%",
    "line\u2028break",
)
INVALID_RATES = (None, float("nan"), float("inf"), float("-inf"))

_TIME_FIELD_JSON = '"time": {"updated": "Feb 29, 2024 23:58:00 UTC"}'

MALFORMED_QUOTES = (
    "",
    "[]",
    "null",
    "17",
    '"warming up"',
    "<html>busy</html>",
    '{"time": {"updated": "Feb 29, 20',
    '{"time": "Feb 29, 2024 23:58:00 UTC"}',
    "{'time': {}}",
    f"[{{{_TIME_FIELD_JSON}}}]",
    f'{{{_TIME_FIELD_JSON}, "bpi": {{"USD": {{"rate_float": 1.5}}}}}} and more',
    f"{{{_TIME_FIELD_JSON}}}{{{_TIME_FIELD_JSON}}}",
    f"{{{_TIME_FIELD_JSON}}},{{{_TIME_FIELD_JSON}}}",
    f"{{{_TIME_FIELD_JSON}}}]}}",
    f'{{{_TIME_FIELD_JSON}}}], "more": [{{}}',
    f'{{{_TIME_FIELD_JSON}, "bpi": []}}',
    f'{{{_TIME_FIELD_JSON}, "bpi": {{"USD": 3}}}}',
    f'{{{_TIME_FIELD_JSON}, "bpi": {{"EUR": {{"rate_float": 2}}, "USD": {{"rate_float": "3"}}}}}}',
    f'{{{_TIME_FIELD_JSON}, "bpi": {{"USD": {{"rate_float": "NaN"}}}}}}',
    f'{{{_TIME_FIELD_JSON}, "bpi": {{"USD": {{"rate_float": true}}}}}}',
)
INCOMPLETE_QUOTES = (
    "{}",
    '{"Time": {"updated": "Feb 29, 2024 23:58:00 UTC"}, "time": null}',
    '{"time": {"updated": 5}, "a": {"b": {"c": {"d": {"e": [{"f": 1}]}}}}, "a.b": null, "x": {"bpi": {"y": false}}}',
    f"{{{_TIME_FIELD_JSON}}}",
    f'{{{_TIME_FIELD_JSON}, "bpi": {{}}}}',
    f'{{{_TIME_FIELD_JSON}, "bpi": null}}',
    f'{{{_TIME_FIELD_JSON}, "bpi": {{"A": null, "B": {{}}, "C": {{"rate_float": null}}, "D": {{"rate_float": 2}}}}}}',
    f'{{{_TIME_FIELD_JSON}, "bpi": {{"A": null, "D": {{"rate_float": 2, "description": 7}}}}}}',
)
INVALID_TIMESTAMPS = (
    "Feb 30, 2024 00:00:00 UTC",
    "Mar 1, 2024 24:00:00 UTC",
    "2024-03-01T00:00:00+00:00",
    " Mar 1, 2024 00:00:00 UTC",
    "Mar 1, 2024 00:00:00 UTC\n",
    "Mar 1, 2024 00:00:00",
    "",
    None,
)
VALID_TIMESTAMPS = {
    "Mar 1, 2024 00:05:00 UTC": utc("2024-03-01 00:05:00"),
    "mAR 01, 2024 0:5:0 GMT": utc("2024-03-01 00:05:00"),
    "Feb 29, 2024 16:05:00 PST": utc("2024-03-01 00:05:00"),
    "Jul 1, 2023 00:00:00 PST": utc("2023-07-01 08:00:00"),
    "Mar 12, 2023 02:30:00 UTC": utc("2023-03-12 02:30:00"),
}
VALID_LOG_RATES = {
    "12.5": 12.5,
    "12": 12.0,
    "-3.": -3.0,
    "+.5": 0.5,
    "1.25E7": 1.25e7,
    "1e-05": 1e-5,
}
INVALID_LOG_LINES = (
    "",
    "2024-01-01 00:0",
    "2024-01-01 00:00:00\t",
    "2024-01-01 00:00:00\tNone",
    "2024-01-01 00:00:00\tNaN",
    "2024-01-01 00:00:00\t1e999",
    "2024-01-01 00:00:00\t1.5d",
    "2024-01-01 00:00:00 1.5",
    "2024-01-01 00:00:00\t1.5 ",
    "2024-01-01 00:00:00\t1.5\r",
    "2024-01-01 00:00:00\t1.5\n2024-01-01 00:01:00\t1.6",
    "2024-01-01 00:00:00\t1.52024-01-01 00:01:00\t1.6",
    "2023-12-32 00:00:00\t1.5",
    "2024-1-1 00:00:00\t1.5",
)


def write_tables(output_dir, empty: bool = False) -> None:
    timestamp_type = pa.timestamp("us", "UTC")
    tick_fields = {"series": pa.string(), "ts": timestamp_type, "rate": pa.float64()}
    rng = np.random.default_rng(7)
    history, quotes = _history(rng), _make_quotes(rng)
    tables = {
        "ticks": (tick_fields, history),
        "live_ticks": (
            {**tick_fields, "arrived_at": timestamp_type},
            _make_live_ticks(rng, history),
        ),
        "responses": (
            {
                "response_id": pa.int64(),
                "feed": pa.string(),
                "poller": pa.string(),
                "fetched_at": timestamp_type,
                "status": pa.int32(),
                "body": pa.string(),
            },
            _make_responses(quotes),
        ),
        "lake_lines": (
            {
                "line_id": pa.int64(),
                "landed_at": timestamp_type,
                "line_text": pa.string(),
            },
            _make_lake_lines(quotes),
        ),
        "stream_records": (
            {
                "sequence_no": pa.int64(),
                "feed": pa.string(),
                "arrived_at": timestamp_type,
                "payload": pa.binary(),
            },
            _make_stream_records(quotes),
        ),
        "tick_log": ({"series": pa.string(), "line_text": pa.string()}, _log()),
        "kernel_candidates": (
            {
                "model_id": pa.int64(),
                "length_scale": pa.float64(),
                "alpha": pa.float64(),
                "noise": pa.float64(),
            },
            [
                (40, 1.0, 1.0, 1e-10),
                (7, 5.0, 0.1, 0.01),
                (9, 5.0, 0.1, 0.01),
                (3, 30.0, 2.0, 0.5),
            ],
        ),
    }
    for name, (fields, rows) in tables.items():
        row_order = (
            [] if empty and name != "kernel_candidates" else rng.permutation(len(rows))
        )
        table = pa.Table.from_pylist(
            [dict(zip(fields, rows[index])) for index in row_order], pa.schema(fields)
        )
        pq.write_table(table, output_dir / f"{name}.parquet")


def _random_walk(rng, n: int, initial_rate: float) -> list[float]:
    return (initial_rate * np.exp(np.cumsum(rng.normal(0, 0.001, n)))).round(4).tolist()


def _make_series_rows(name: str, start, offset_seconds, rates) -> list[tuple]:
    return [
        (name, start + timedelta(seconds=int(offset)), rate)
        for offset, rate in zip(offset_seconds, rates)
    ]


def _history(rng) -> list[tuple]:
    offsets = np.arange(2_000) * 60
    usd_rates = _random_walk(rng, 1_600, 3_000)
    usd_rates[100], usd_rates[200], usd_rates[300] = 10 * usd_rates[99], 0.0, -1.0
    usd_rates[400:590] = [usd_rates[400]] * 190
    usd_rates[700:730] = [usd_rates[700]] * 30
    gap_probabilities = [0.1] * 4 + [0.5, 0.07] + [0.009] * 3 + [0.003]
    gaps = rng.choice(
        [0, 1, 7, 59, 60, 61, 600, 1_800, 3_660, 90_000], 1_600, p=gap_probabilities
    )
    rows = _make_series_rows("USD", HISTORY_START, np.cumsum(gaps), usd_rates)
    rows += rows[::40]
    rows += _make_series_rows(
        "EUR", HISTORY_START, offsets + 13, _random_walk(rng, 400, 40_000_000)
    )
    rows += _make_series_rows(
        "EUR", utc("2024-01-01 00:30:00"), offsets, _random_walk(rng, 50, 39_000_000)
    )
    rows += _make_series_rows("CONSTANT", HISTORY_START, offsets, [0.1] * 620)
    rows += _make_series_rows(
        "THAWING", HISTORY_START, offsets, [7.7] * 97 + _random_walk(rng, 25, 7.7)
    )
    rows += _make_series_rows(
        "ONE SECOND",
        HISTORY_START,
        [0, 30, *[60] * 550, 120, 400],
        _random_walk(rng, 554, 500),
    )
    copied_rows = _make_series_rows(
        "COPIED", HISTORY_START, offsets, _random_walk(rng, 90, 0.8)
    )
    rows += copied_rows + [copied_rows[45]] * 45
    for length in (1, 2, 60, 61, 121):
        rows += _make_series_rows(
            f"LENGTH {length}",
            utc("2023-12-31 23:30:00"),
            offsets,
            _random_walk(rng, length, 20),
        )
    for name in EDGE_CASE_SERIES_NAMES:
        rows += _make_series_rows(
            name,
            HISTORY_START,
            offsets,
            [*_random_walk(rng, 5, 9), *INVALID_RATES, 9.0],
        )
    return rows + _make_series_rows("UNUSABLE", HISTORY_START, offsets, INVALID_RATES)


def _make_live_ticks(rng, history: list[tuple]) -> list[tuple]:
    ticks = _make_series_rows(
        "USD",
        LIVE_START,
        np.cumsum(rng.choice([0, 5, 20, 60], 500)),
        _random_walk(rng, 500, 3_000),
    )
    ticks += _make_series_rows(
        "NEW", LIVE_START, np.arange(170) * 60, _random_walk(rng, 170, 55)
    )
    ticks += _make_series_rows("CONSTANT", LIVE_START, np.arange(20) * 60, [0.1] * 20)
    for name in EDGE_CASE_SERIES_NAMES:
        ticks += _make_series_rows(
            name,
            LIVE_START,
            np.arange(7) * 60,
            [*INVALID_RATES, *_random_walk(rng, 3, 9)],
        )
    ticks += ticks[::9]
    delays = rng.choice(
        [-1, 0, 2.5, 40, 900, 7_200], len(ticks), p=[0.02, 0.2, 0.6, 0.1, 0.05, 0.03]
    )
    rows = [
        (*tick, tick[1] + timedelta(seconds=delay))
        for tick, delay in zip(ticks, delays)
    ]
    burst_at = LIVE_START + timedelta(minutes=100)
    rows += [(*tick, burst_at) for tick in history[:1_600:200] + [ticks[250]] * 40]
    return rows + [
        ("USD", history[800][1], 2_999.0, burst_at),
        ("EUR", utc("2024-01-15 12:00:00"), 39_500_000.0, burst_at),
    ]


def _make_quote_json(updated, rates: dict, description=None, **extra_fields) -> str:
    description_field = {} if description is None else {"description": description}
    bpi = {
        name: {"rate_float": rate, **description_field} for name, rate in rates.items()
    }
    return json.dumps(
        {**extra_fields, "bpi": bpi, "time": {"updated": updated}},
        ensure_ascii=description is None,
    )


def _make_quotes(rng) -> list[tuple]:
    """Return ``(feed, sent_at, text)`` tuples."""
    texts = [*MALFORMED_QUOTES, *INCOMPLETE_QUOTES]
    texts += [
        _make_quote_json(updated, {"USD": 3_000})
        for updated in (*INVALID_TIMESTAMPS, *VALID_TIMESTAMPS)
    ]
    texts += [
        _make_quote_json(
            "Jan 31, 2024 21:09:00 UTC",
            dict.fromkeys(EDGE_CASE_SERIES_NAMES, 9.0),
            "券\u2029",
            notice="{x" * 30_000,
        )
    ]
    for minute, rate in enumerate(_random_walk(rng, 130, 3_000)):
        updated = f"{LIVE_START + timedelta(minutes=minute):%b %d, %Y %H:%M:%S} UTC"
        texts.append(
            _make_quote_json(
                updated,
                {"USD": rate, "EUR": round(rate * 0.9, 4)},
                ("Old", "New", None)[minute // 50],
            )
        )
    texts += texts[:45]
    offsets = np.cumsum(
        rng.choice([0, 60, 300, 300.001], len(texts), p=[0.1, 0.8, 0.05, 0.05])
    )
    return [
        (
            "feed-main" if index % 7 else "Feed-main ",
            LIVE_START + timedelta(seconds=offset),
            text,
        )
        for index, (offset, text) in enumerate(zip(offsets, texts))
    ]


def _make_responses(quotes: list[tuple]) -> list[tuple]:
    responses = [
        (feed, "primary", sent_at, 200, text) for feed, sent_at, text in quotes
    ]
    for feed, sent_at, text in quotes[::3]:
        responses.append(
            (feed, "backup", sent_at, 200, text.replace('"bpi": ', '\r\n  "bpi":\n'))
        )
    feed, sent_at, text = quotes[60]
    for status, body in ((203, text), (503, "busy"), (None, None), (200, None)):
        responses.append((feed, "primary", sent_at, status, body))
    return [
        (len(responses) - index, *response) for index, response in enumerate(responses)
    ]


def _make_lake_lines(quotes: list[tuple]) -> list[tuple]:
    return [
        (index, sent_at, text)
        for index, (_, sent_at, text) in enumerate(
            quotes[:100] + quotes[104:] + quotes[120:125]
        )
    ]


def _make_stream_records(quotes: list[tuple]) -> list[tuple]:
    messages = [
        (feed, sent_at, text.encode() + b"\n")
        for feed, sent_at, text in quotes[:120] + quotes[123:] + quotes[100:102]
    ]
    feed, sent_at, payload = messages[90]
    messages += [
        (feed, sent_at, b"\x8b\xff\x00"),
        (feed, sent_at, payload.replace(b"EUR", b"EU\xff")),
    ]
    records = [(index, *message) for index, message in enumerate(messages)]
    return records + records[::10]


def _log() -> list[tuple]:
    lines = [
        *(f"2024-03-10 02:30:00\t{rate}" for rate in VALID_LOG_RATES),
        *INVALID_LOG_LINES,
    ]
    return [
        (name, line)
        for name in ("USD", "USD", *EDGE_CASE_SERIES_NAMES)
        for line in lines
    ]
