"""Test operators on small handwritten inputs, and queries that have no reference SQL."""

import json

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from rateloom.operators import quality, recent, rolling, summaries, views
from rateloom.operators.blocks import BLOCK_ROWS_SETTING
from rateloom.queries.catalog import QUERIES
from tests import brute_force as brute
from tests.helpers import (
    assert_near_rank,
    assert_rows,
    assert_same_rows,
    to_pandas,
    make_ticks,
    settings,
    read_table_as_pandas,
    utc,
)

EDGE_TICKS = [
    ("2024-01-31 23:58", 10),
    ("2024-01-31 23:58", 10),
    ("2024-01-31 23:59", 13),
    ("2024-02-01 00:00", 20),
    ("2024-02-01 00:05", 22),
    ("2024-02-01 00:05", 24),
    ("2024-03-01 00:10", 34),
]


@pytest.fixture(scope="module")
def edges(spark):
    return make_ticks(
        spark,
        [("A", utc(time).timestamp(), rate) for time, rate in reversed(EDGE_TICKS)],
    )


@pytest.fixture(scope="module")
def ramp(spark):
    """Return 10,200 ticks at one-minute intervals, each with a rate equal to its zero-based index."""
    return spark.range(10_200).selectExpr(
        "'A' AS series", "timestamp_seconds(60 * id) AS ts", "double(id) AS rate"
    )


def test_series_scope_features_span_calendar_boundaries(edges):
    features = to_pandas(rolling.build_feature_table(edges)).sort_values(
        ["rate", "target"]
    )
    np.testing.assert_allclose(features.rolling_mean, [10, 10, 11, 13.25, 15, 16.5, 19])
    np.testing.assert_array_equal(features.target, [10, 13, 20, 22, 24, 34, np.nan])


def test_day_hour_features_reset_hourly_and_span_months(edges):
    features = to_pandas(
        rolling.build_feature_table(edges, scope="day_hour")
    ).sort_values(["rate", "target"])
    np.testing.assert_allclose(features.rolling_mean, [10, 10, 11, 20, 21, 22, 25])
    np.testing.assert_allclose(
        features.rolling_std,
        [np.nan, 0, 1.732051, np.nan, 1.414214, 2, 6.218253],
        rtol=1e-6,
    )
    np.testing.assert_array_equal(features.target, [10, 13, np.nan, 22, 24, 34, np.nan])


def test_missing_values_are_null_rather_than_nan(edges):
    counts_df = rolling.build_feature_table(edges, steps=3).agg(
        F.count("rolling_std"), F.count("target")
    )
    assert tuple(counts_df.first()) == (6, 4)


def test_unknown_scope_raises_error(edges):
    with pytest.raises(ValueError, match="scope"):
        rolling.build_feature_table(edges, scope="month")


def test_duplicate_timestamps_fan_out_only_when_enabled(edges):
    assert quality.distinct_ticks(edges).count() == 6
    assert views.recent_rolling_means(edges).count() == 7
    assert views.recent_rolling_means(edges, fan_out=True).count() == 11


@pytest.mark.parametrize("block_rows", ["100000", "500"])
def test_row_limits_apply_after_rolling_mean(spark, ramp, block_rows):
    def get_count_and_min(df, column="rate"):
        return tuple(df.agg(F.count("*"), F.min(column)).first())

    with settings(spark, {BLOCK_ROWS_SETTING: block_rows}):
        assert get_count_and_min(recent.latest_rows(ramp, recent.WEEK_TICKS)) == (
            10_080,
            120,
        )
        assert get_count_and_min(recent.window_rows(recent.latest_windows(ramp))) == (
            60,
            10_140,
        )
        assert get_count_and_min(
            views.recent_rolling_means(ramp, recent.DAY_TICKS), "rolling_mean"
        ) == (1_440, 8_745)


def test_recent_day_hour_means_include_blocks_from_earlier_months(spark):
    ticks_df = make_ticks(
        spark, [("A", 900 * step, step % 89) for step in range(4 * 24 * 65)]
    )
    expected = to_pandas(views.recent_rolling_means(ticks_df, 50, scope="day_hour"))
    with settings(spark, {BLOCK_ROWS_SETTING: "200"}):
        assert_same_rows(
            views.recent_rolling_means(ticks_df, 50, scope="day_hour"), expected
        )


def test_downsampling_supports_custom_base(ramp):
    downsampled = to_pandas(recent.downsample_history(ramp, base=10)).sort_values("age")
    assert list(downsampled.age) == [0, 1, 10, 100, 1_000, 10_000]
    assert list(downsampled.rate + downsampled.age) == [10_199] * 6


def test_window_rows_supports_newest_first_positions(edges):
    rows = to_pandas(
        recent.window_rows(
            recent.latest_windows(edges, n=3), newest_first_positions=True
        )
    ).sort_values("x")
    assert list(rows.rate) == [34, 24, 22]


@pytest.mark.parametrize("name", ["chronological_view", "serve_high_low"])
def test_pages_are_sorted_oldest_period_first(spark, small_dir, name):
    rows = to_pandas(QUERIES[name](spark, small_dir))
    sort_keys = list(
        rows.filter(["view_name", "series", "periods_from_now"]).itertuples(index=False)
    )
    assert sort_keys == sorted(sort_keys)


def test_rolling_apply(spark, data_dir):
    expected = []
    for name, ticks in brute.read_history(data_dir).items():
        rates = ticks.rate.to_numpy()
        for i, ts in enumerate(ticks.ts):
            window = rates[max(0, i - 59) : i + 1]
            expected.append(
                (
                    name,
                    ts,
                    window[-1],
                    len(window),
                    np.triu(np.subtract.outer(window, window)).max(),
                )
            )
    assert_rows(QUERIES["rolling_apply"](spark, data_dir), expected, rtol=0)


def test_rolling_apply_supports_custom_aggregate_and_window_length(edges):
    result = to_pandas(
        rolling.rolling_apply(edges, lambda windows: windows[:, 0], length=3)
    ).sort_values(["rate", "n"])
    assert list(result.n) == [1, 2, 3, 3, 3, 3, 3]
    assert list(result.value) == [10, 10, 10, 10, 13, 20, 22]


def test_rate_quantiles(spark, data_dir):
    ticks = brute.read_valid_ticks(data_dir, "ticks")
    daily_rates = dict(list(ticks.groupby(["series", ticks.ts.dt.date]).rate))
    result = to_pandas(QUERIES["approx_rate_quantiles"](spark, data_dir))
    assert_rows(
        result[["series", "date", "n"]],
        [(*key, len(rates)) for key, rates in daily_rates.items()],
    )
    for row in result.itertuples():
        for quantile, estimate in ((0.05, row.p05), (0.5, row.p50), (0.95, row.p95)):
            assert_near_rank(
                daily_rates[row.series, row.date], estimate, quantile, slack=0.01
            )


def test_approx_distinct_counts_are_exact_at_low_cardinality(spark, data_dir):
    ticks = brute.read_valid_ticks(data_dir, "ticks")
    expected = [
        (
            granularity,
            period.start_time.date(),
            len(group),
            len(group.drop_duplicates()),
            group.series.nunique(),
        )
        for granularity, freq in (("day", "D"), ("month", "M"))
        for period, group in ticks.groupby(ticks.ts.dt.to_period(freq))
    ]
    assert_rows(QUERIES["approx_distinct_ticks"](spark, data_dir), expected)


def test_approx_distinct_counts_are_close_at_high_cardinality_and_ignore_duplicates(
    spark,
):
    ticks_df = spark.range(172_800).selectExpr(
        "string(id % 50000) AS series", "timestamp_seconds(id) AS ts", "1d AS rate"
    )
    baseline = to_pandas(summaries.approx_distinct_ticks(ticks_df.coalesce(1)))
    np.testing.assert_allclose(baseline.distinct_ticks, baseline.n_rows, rtol=0.03)
    np.testing.assert_allclose(baseline.distinct_series, 50_000, rtol=0.03)
    with_duplicates_df = summaries.approx_distinct_ticks(
        ticks_df.union(ticks_df).repartition(7)
    )
    assert_same_rows(with_duplicates_df.drop("n_rows"), baseline.drop(columns="n_rows"))


def iter_json_fields(value, path=()):
    json_types = {
        dict: "object",
        list: "array",
        str: "string",
        bool: "boolean",
        type(None): "null",
    }
    for key, field_value in value.items() if isinstance(value, dict) else ():
        field_path = (*path, "*" if path == ("bpi",) else key)
        yield ".".join(field_path), json_types.get(type(field_value), "number")
        yield from iter_json_fields(field_value, field_path)


def test_field_profile(spark, data_dir):
    occurrences = []
    for line in read_table_as_pandas(data_dir, "lake_lines").itertuples():
        try:
            occurrences += [
                (*field, line.landed_at)
                for field in set(iter_json_fields(json.loads(line.line_text)))
            ]
        except json.JSONDecodeError:
            continue
    field_stats = (
        pd.DataFrame(occurrences)
        .groupby([0, 1])[2]
        .agg(["size", "min", "max"])
        .reset_index()
    )
    assert_rows(
        QUERIES["profile_quote_fields"](spark, data_dir),
        list(field_stats.itertuples(index=False, name=None)),
    )
