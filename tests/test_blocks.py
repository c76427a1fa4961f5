"""Check that splitting a series into blocks bounds block size and preserves results under data skew."""

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from rateloom.models.arrays import (
    merge_moments,
    range_moments,
    sort_order,
    trailing_moments,
)
from rateloom.operators import (
    arrivals,
    cuts,
    packed,
    quality,
    recent,
    rolling,
    timeline,
)
from rateloom.operators.blocks import BLOCK_ROWS_SETTING, is_core_row, split_series
from rateloom.session import BROADCAST_BYTES_SETTING
from tests import brute_force as brute
from tests.helpers import assert_same_rows, to_pandas, physical_plan, settings

ROWS = 90_000
BLOCK_ROWS = 2_000

# SQL expressions for the epoch seconds and rate of the skewed third of the rows.
SKEW_SCENARIOS = {
    "one series": ("id", "100 + id % 97"),
    "one second": ("500", "id"),
    "one tick": ("500", "42"),
}


def make_skewed_ticks(spark, scenario):
    seconds_expr, rate_expr = SKEW_SCENARIOS[scenario]
    return spark.range(ROWS).selectExpr(
        "if(id % 3 = 0 OR id % 50 = 1, 'HOT', string(id % 50)) AS series",
        f"timestamp_seconds(if(id % 3 = 0, {seconds_expr}, id)) AS ts",
        f"double(if(id % 3 = 0, {rate_expr}, 50 + id % 13)) AS rate",
    )


def reference_features(ticks):
    series_window = Window.partitionBy("series").orderBy("ts", "rate")
    return ticks.select(
        "*",
        F.avg("rate").over(series_window.rowsBetween(-30, 0)).alias("rolling_mean"),
        F.stddev_samp("rate")
        .over(series_window.rowsBetween(-30, 0))
        .alias("rolling_std"),
        F.lead("rate").over(series_window).alias("target"),
    )


def assert_block_sizes_bounded(blocks, expected_core_rows):
    sizes = to_pandas(
        blocks.rows.groupBy("series", "block").agg(
            F.count("*").alias("n"), F.count_if(is_core_row()).alias("own")
        )
    )
    assert sizes.n.max() <= cuts.SLACK * BLOCK_ROWS
    assert sizes.own.sum() == expected_core_rows
    assert sizes.n.sum() <= 1.1 * expected_core_rows


@pytest.mark.parametrize("hot_spot", SKEW_SCENARIOS)
def test_skewed_input_yields_bounded_blocks_and_correct_features(spark, hot_spot):
    ticks = make_skewed_ticks(spark, hot_spot)
    with settings(spark, {BLOCK_ROWS_SETTING: str(BLOCK_ROWS)}):
        assert_block_sizes_bounded(split_series(ticks, 30, 1), ROWS)
        assert_same_rows(
            rolling.build_feature_table(ticks).drop("day", "hour"),
            reference_features(ticks),
        )


@pytest.mark.parametrize(
    "operator", [timeline.tick_gaps, timeline.minute_grid, rolling.next_target]
)
def test_rows_per_window_task_stay_bounded_on_large_table(spark, operator):
    ticks = spark.range(ROWS).selectExpr(
        "string(id % 900) AS series", "timestamp_seconds(id) AS ts", "1d AS rate"
    )
    expected = to_pandas(operator(ticks).groupBy("series").count())
    with settings(spark, {BLOCK_ROWS_SETTING: str(BLOCK_ROWS)}):
        result = operator(ticks)
        assert physical_plan(result).count("Exchange") == 1
        counts = to_pandas(
            result.withColumn("task", F.spark_partition_id())
            .groupBy("task", "series")
            .count()
        )
    assert (
        counts.groupby("task").size().max() * (ROWS // 900) <= cuts.SLACK * BLOCK_ROWS
    )
    assert_same_rows(counts.drop(columns="task"), expected)


def test_ticks_are_packed_in_bounded_chunks_with_aligned_arrays(spark):
    ids_df = spark.range(600_000, numPartitions=1)
    input_df = ids_df.selectExpr(
        "nullif(string(id % 3), '0') AS series", "id", "-id AS twin"
    )
    packed_df = packed.pack_within_partitions(input_df, ["series"], ["id", "twin"])
    assert "Exchange" not in physical_plan(packed_df)
    chunks = to_pandas(packed_df)
    assert len(chunks) == 9
    assert np.array_equal(np.sort(np.concatenate(chunks.id)), np.arange(600_000))
    for chunk in chunks.itertuples():
        assert np.array_equal(chunk.id, -chunk.twin) and set(chunk.id % 3) == {
            int(chunk.series or 0)
        }


def test_large_table_is_packed_before_partial_aggregation(spark):
    ticks = make_skewed_ticks(spark, "one series").withColumn(
        "series", F.nullif("series", F.lit("2"))
    )
    with settings(spark, {BLOCK_ROWS_SETTING: str(ROWS // 8)}):
        features = rolling.build_feature_table(ticks).drop("day", "hour")
        assert (
            "MapInArrow" in physical_plan(features).partition("partial_collect_list")[2]
        )
        assert_same_rows(features, reference_features(ticks))


def test_heavily_duplicated_ticks_are_deduplicated_or_numbered(spark):
    ticks = make_skewed_ticks(spark, "one tick")
    expected_downsampled = to_pandas(recent.downsample_history(ticks))
    with settings(spark, {BLOCK_ROWS_SETTING: str(BLOCK_ROWS)}):
        assert_block_sizes_bounded(
            split_series(ticks, distinct=True), ticks.distinct().count()
        )
        assert_same_rows(recent.downsample_history(ticks), expected_downsampled)


def test_rates_at_skewed_timestamp_are_counted_without_window(spark):
    ticks = make_skewed_ticks(spark, "one second")
    result = quality.distinct_ticks(ticks, crowded_rows=BLOCK_ROWS)
    assert "Window" not in physical_plan(result)
    assert_same_rows(result, quality.distinct_ticks(ticks))


def test_multi_round_split_with_broadcast_disabled(spark, monkeypatch):
    monkeypatch.setattr(cuts, "FAN_OUT", 32)
    ticks = make_skewed_ticks(spark, "one series")
    expected_downsampled = to_pandas(recent.downsample_history(ticks))
    with settings(spark, {BLOCK_ROWS_SETTING: "600", BROADCAST_BYTES_SETTING: "0"}):
        features = rolling.build_feature_table(ticks).drop("day", "hour")
        assert physical_plan(features).count("SortMergeJoin") == 2
        assert_same_rows(features, reference_features(ticks))
        assert_same_rows(recent.downsample_history(ticks), expected_downsampled)


def test_physical_plan_stays_small_with_thousands_of_blocks(spark):
    blocks = split_series(make_skewed_ticks(spark, "one tick"), block_rows=30)
    assert blocks.most_blocks > 1_000
    assert (
        len(physical_plan(blocks.rows.join(blocks.places(), ["series", "block"])))
        < 30_000
    )


def test_skewed_hour_is_pruned_before_shuffle_by_series(spark):
    ticks = make_skewed_ticks(spark, "one second")
    expected_latest = (
        to_pandas(ticks).sort_values(["ts", "rate"]).groupby("series").tail(1_900)
    )
    with settings(spark, {BLOCK_ROWS_SETTING: str(BLOCK_ROWS)}):
        assert (
            recent.filter_recent_history(ticks, 1_900).where("series = 'HOT'").count()
            < 2 * 1_900
        )
        assert_same_rows(recent.latest_rows(ticks, 1_900), expected_latest)


@hypothesis_settings(database=None, deadline=None)
@given(st.lists(st.integers(0, 30), min_size=1), st.integers(1, 6))
def test_window_history(positions, window_size):
    windows, window_index_by_row = arrivals._window_history(
        np.array(positions, dtype=np.intc), window_size
    )
    expected = [
        ([-1] * window_size + sorted(set(positions[: row + 1])))[-window_size:]
        for row in range(len(positions))
    ]
    assert windows[window_index_by_row].tolist() == expected


prices = st.lists(
    st.sampled_from([0.0, 0.1, 7.25, 7.5, 4e7, 4e7 + 0.5]), min_size=1, max_size=50
)


@hypothesis_settings(database=None, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 5), st.integers(0, 5)), min_size=1))
def test_sort_order(pairs):
    assert [pairs[index] for index in sort_order(np.array(pairs).T)] == sorted(pairs)


@hypothesis_settings(database=None, deadline=None)
@given(prices, st.integers(1, 8))
def test_trailing_moments(rates, window_size):
    frames = [
        rates[max(0, end - window_size) : end] for end in range(1, len(rates) + 1)
    ]
    mean, std = trailing_moments(np.array(rates), window_size)
    np.testing.assert_allclose(mean, [np.mean(values) for values in frames], rtol=1e-12)
    np.testing.assert_allclose(
        std, [brute.sample_std(values) for values in frames], rtol=1e-9
    )


@hypothesis_settings(database=None, deadline=None)
@given(prices, st.integers(0, 20))
def test_range_moments_ignore_values_outside_range(rates, lookback):
    rates, keys = np.array(rates), np.arange(len(rates)) // 2
    range_ends, *moments = merge_moments(
        keys, np.ones(len(rates)), rates, np.zeros(len(rates))
    )
    for end, n, mean, sum_squared_deviations in zip(
        range_ends,
        *range_moments(*moments, np.maximum(range_ends - lookback, 0), range_ends),
    ):
        values = rates[(keys >= end - lookback) & (keys <= end)]
        expected = (
            len(values),
            values.mean(),
            len(values) * values.var() * (np.ptp(values) > 0),
        )
        assert (n, mean, sum_squared_deviations) == pytest.approx(
            expected, rel=1e-6, abs=0
        )
