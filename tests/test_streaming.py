"""Test that streaming jobs give the same result in a single batch as across restarts with a replayed micro-batch."""

import json
from collections import Counter
from functools import partial
from itertools import product

import pandas as pd
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from rateloom.operators.forecast import forecast
from rateloom.plans.publish import publish_best_models
from rateloom.plans.system import run_pipeline
from rateloom.queries import storage, streams
from rateloom.queries.common import (
    RECORD_TICKS,
    RESPONSE_TICKS,
    read_candidate_kernels,
    read_stored_ticks,
)
from rateloom.schemas import LIVE_TICKS_SCHEMA, RESPONSES_SCHEMA, TICKS_SCHEMA
from rateloom.sources import lake, tables
from rateloom.sources.inputs import read_parquet, read_table, stream_parquet
from rateloom.sources.replay import replay_in_batches
from rateloom.sources.views import ViewStore
from rateloom.streaming import accuracy, forecasts, quotes, ticks
from rateloom.streaming.runner import Run, update_sink
from rateloom.streaming.sessions import FeedSessions
from rateloom.streaming.windows import stream_window_updates
from tests import brute_force as brute
from tests.brute_force import HORIZONS
from tests.helpers import (
    assert_near_rank,
    assert_rows,
    assert_same_rows,
    delete_last_commit,
    to_pandas,
    make_ticks,
    run_sql,
    settings,
    read_table_as_pandas,
    utc,
)

START = utc("2024-03-01 00:00:00")


@pytest.fixture
def in_parts(spark, awkward_dir, tmp_path):
    """Run ``job(stream, run)`` on an edge-case table in three batches, simulating a crash after the second."""

    def run_in_batches(job, table="live_ticks", order=None):
        input_df = read_table(spark, awkward_dir, table)
        runner = Run(f"{tmp_path}/checkpoints")
        arrival = F.col("fetched_at" if table == "responses" else "arrived_at")
        replay_df = input_df.withColumn(
            "turn", arrival if order is None else order(arrival)
        )
        results = []
        for stream in replay_in_batches(
            replay_df, "turn", f"{tmp_path}/inbox", count=3
        ):
            results.append(job(stream.drop("turn"), run=runner))
            if len(results) == 2:
                delete_last_commit(runner)
        return results

    return run_in_batches


@pytest.fixture
def early_compaction(monkeypatch):
    """Trigger table compaction after the second micro-batch, which ``in_parts`` runs twice."""
    monkeypatch.setattr(tables, "_MANY_FILES", 2)
    for module in (ticks, accuracy):
        monkeypatch.setattr(module, "COMPACT_EVERY", 2)


def shuffled(arrival):
    return F.timestamp_seconds(F.pmod(F.xxhash64(arrival), F.lit(1_000)))


@pytest.mark.parametrize(
    ("job_type", "query", "expected"),
    [
        (ticks.LiveFeatures, streams.stream_rolling_stats, brute.rolling_on_arrival),
        (
            accuracy.ForecastHistory,
            streams.stream_forecast_cycles,
            brute.cycle_forecasts,
        ),
        (
            accuracy.AccuracyMonitor,
            streams.stream_forecast_errors,
            brute.forecast_errors,
        ),
    ],
)
class TestJobsThatFollowArrivalOrder:
    def test_single_batch(self, spark, data_dir, job_type, query, expected):
        assert_same_rows(query(spark, data_dir), expected(data_dir), rtol=1e-8)

    def test_across_restarts(
        self,
        spark,
        awkward_dir,
        tmp_path,
        in_parts,
        early_compaction,
        job_type,
        query,
        expected,
    ):
        job = job_type(spark, f"{tmp_path}/output")
        in_parts(job.run)
        assert_same_rows(job.read(), expected(awkward_dir), rtol=1e-8)


def test_reissued_forecast_retracts_original_across_dates(spark, tmp_path):
    batches = [
        [("A", utc("2024-03-01 23:59:00"), 1.0, utc("2024-03-05 10:00:10"))],
        [("A", utc("2024-03-05 10:00:00"), 1.0, utc("2024-03-05 10:00:20"))],
        [("A", utc("2024-03-02 00:00:00"), 1.0, utc("2024-03-05 10:01:10"))]
        + [("A", utc("2024-03-05 10:01:00"), 4.0, utc("2024-03-05 10:01:20"))],
    ]
    monitor = accuracy.AccuracyMonitor(spark, f"{tmp_path}/output")
    for rows in batches:
        spark.createDataFrame(rows, LIVE_TICKS_SCHEMA).write.mode("append").parquet(
            f"{tmp_path}/inbox"
        )
        monitor.run(
            stream_parquet(spark, f"{tmp_path}/inbox", LIVE_TICKS_SCHEMA),
            Run(f"{tmp_path}/checkpoints"),
        )
    assert_rows(monitor.read(), [("A", 1, 1, 3.0)])


def test_retracting_large_error_preserves_precision_of_small_errors(spark, tmp_path):
    batches = [[(0, 1.0), (60, 1.001)], [(61, 1e12)], [(62, 1.002)]]
    monitor = accuracy.AccuracyMonitor(spark, f"{tmp_path}/output")
    for rows in batches:
        batch_df = make_ticks(spark, [("A", *row) for row in rows]).withColumn(
            "arrived_at", F.col("ts")
        )
        batch_df.write.mode("append").parquet(f"{tmp_path}/inbox")
        monitor.run(
            stream_parquet(spark, f"{tmp_path}/inbox", LIVE_TICKS_SCHEMA),
            Run(f"{tmp_path}/checkpoints"),
        )
    assert_rows(monitor.read(), [("A", 1, 1, 0.002)])


def test_window_state_handles_duplicates_evictions_and_late_ticks(spark, tmp_path):
    steps = [
        ([(10, 1), (10, 1), (12, 2)], [1, 2]),
        ([(12, 2), (14, 3), (15, 4)], [2, 3, 4]),
        ([(13, 9)], [9, 3, 4]),
        ([(10, 1)], [9, 3, 4]),
        ([(15, 5)], [3, 4, 5]),
    ]
    emitted_windows = []

    def collect_windows(batch_df, batch_id):
        emitted_windows.extend(
            row.rate for row in batch_df.select("ticks.rate").collect()
        )

    for rows, _ in steps:
        make_ticks(spark, [("A", *row) for row in rows]).write.mode("append").parquet(
            f"{tmp_path}/inbox"
        )
        windows_df = stream_window_updates(
            stream_parquet(spark, f"{tmp_path}/inbox", TICKS_SCHEMA), n=3
        )
        Run(f"{tmp_path}/checkpoints").execute(
            spark, windows=update_sink(windows_df, collect_windows)
        )
    assert emitted_windows == [window for _, window in steps]


def test_published_windows_and_projections(spark, awkward_dir, tmp_path, in_parts):
    views = ViewStore(spark, f"{tmp_path}/views")
    reports = in_parts(
        partial(forecasts.publish_live, views=views, model=forecast), order=shuffled
    )
    assert [report.cycles for report in reports] == [1, 1, 2]
    assert_same_rows(
        views.load("window").drop("x"), run_sql(awkward_dir, streams.STREAM_LATEST_SQL)
    )
    windows = brute.get_latest_windows(
        brute.read_valid_ticks(awkward_dir, "live_ticks")
    )
    expected = [
        (name, h, brute.predict(window.rate, horizon=h))
        for name, window in windows.items()
        for h in HORIZONS
    ]
    assert_rows(
        views.load("projections").select("series", "horizon", "prediction"), expected
    )
    expected_labelled = [
        (name, f"{horizon}-min", prediction) for name, horizon, prediction in expected
    ]
    assert_rows(
        streams.stream_publish(spark, awkward_dir).select(
            "series", "label", "prediction"
        ),
        expected_labelled,
    )


def assert_fitted_forecasts(result, input_ticks):
    windows = brute.get_latest_windows(input_ticks)
    result = to_pandas(result)
    expected_metadata = [
        (name, h, window.ts.max(), len(window))
        for name, window in windows.items()
        for h in HORIZONS
    ]
    assert_rows(result[["series", "horizon", "as_of", "n"]], expected_metadata)
    for row in result.itertuples():
        rates, kernel = windows[row.series].rate, (row.length_scale, row.alpha, 1e-10)
        assert row.prediction == pytest.approx(
            brute.predict(rates, kernel, row.horizon), rel=1e-7
        )
        grid_scores = [
            brute.log_likelihood(rates, (a, b, 1e-10))
            for a in (0.1, 1.0, 3.0)
            for b in (0.1, 1.0, 3.0)
        ]
        assert (
            rates.nunique() == 1
            or brute.log_likelihood(rates, kernel) >= max(grid_scores) - 0.001
        )


def test_refitted_forecasts(spark, data_dir):
    assert_fitted_forecasts(
        streams.stream_forecast(spark, data_dir),
        brute.read_valid_ticks(data_dir, "live_ticks"),
    )
    replayed_ticks_sql = f"SELECT series, ts, rate FROM {RECORD_TICKS} WHERE arrived_at >= '2024-02-28 23:00:00+00'"
    assert_fitted_forecasts(
        streams.live_forecast(spark, data_dir), run_sql(data_dir, replayed_ticks_sql)
    )


def test_consumer_across_restarts(spark, awkward_dir, tmp_path, in_parts):
    views = ViewStore(spark, f"{tmp_path}/views")
    rejects_path = f"{tmp_path}/rejects"
    in_parts(
        partial(forecasts.consume, start=START, views=views, rejects_path=rejects_path),
        "stream_records",
    )
    assert_fitted_forecasts(
        views.load("projections"), run_sql(awkward_dir, streams.STREAM_REPLAY_SQL)
    )
    quarantined = to_pandas(spark.read.parquet(rejects_path))
    assert set(quarantined.reason) == {
        "malformed_json",
        "bad_timestamp",
        "missing_rate",
    }
    assert b"\x8b\xff\x00" in set(quarantined.payload)


def test_consumer_processes_full_backlog_when_restarted_with_later_start_time(
    spark, awkward_dir, tmp_path, in_parts
):
    views = ViewStore(spark, f"{tmp_path}/views")
    start_times = iter([START, utc("2025-01-01"), utc("2026-01-01")])

    def run_consumer(records_df, run):
        forecasts.consume(
            records_df,
            next(start_times),
            views,
            f"{tmp_path}/rejects",
            run,
            currencies=["EUR"],
        )

    in_parts(run_consumer, "stream_records")
    replayed_ticks = run_sql(awkward_dir, streams.STREAM_REPLAY_SQL)
    assert_fitted_forecasts(
        views.load("projections"), replayed_ticks[replayed_ticks.series == "EUR"]
    )


def test_refitting_uncentred_rates_newest_first(spark, data_dir):
    windows = brute.get_latest_windows(brute.read_valid_ticks(data_dir, "live_ticks"))
    result = to_pandas(streams.live_forecast_as_coded(spark, data_dir))
    offset_by_label = {"1-min": 0, "5-min": 5, "10-min": 10}
    expected_metadata = [
        (name, label, window.ts.max(), len(window))
        for name, window in windows.items()
        for label in offset_by_label
    ]
    assert_rows(result[["series", "label", "as_of", "n"]], expected_metadata)
    for row in result.itertuples():
        rates = windows[row.series].rate.to_numpy()[::-1]
        kernel = (row.length_scale, row.alpha, 1e-10)
        expected = brute.posterior_mean(
            rates, kernel, row.n + offset_by_label[row.label], centred=False
        )
        assert row.prediction == pytest.approx(expected, rel=1e-6)
        candidates = list(product((0.1, 1.0, 3.0), repeat=2))
        for factor in (1.05, 1 / 1.05):
            candidates += [
                (row.length_scale * factor, row.alpha),
                (row.length_scale, row.alpha * factor),
            ]
        fitted_score = brute.raw_log_likelihood(rates, kernel)
        for candidate in (
            params
            for params in candidates
            if 1e-5 <= min(params) and max(params) <= 1e5
        ):
            assert brute.raw_log_likelihood(
                rates, (*candidate, 1e-10)
            ) <= fitted_score + 0.01 + 1e-6 * abs(fitted_score)


def expected_selected_forecasts(data_dir):
    history = brute.read_history(data_dir)
    kernels = brute.read_kernels(data_dir)
    rows = []
    for name, window in brute.get_latest_windows(
        brute.read_valid_ticks(data_dir, "ticks", "live_ticks")
    ).items():
        model_id = min(kernels)
        if len(history.get(name, ())) > 60:
            model_id = brute.select_best_model(
                {
                    key: brute.rms(brute.errors(history[name].rate, kernels[key]))
                    for key in kernels
                }
            )
        rows += [
            (
                name,
                h,
                model_id,
                window.ts.max(),
                brute.predict(window.rate, kernels[model_id], h),
            )
            for h in HORIZONS
        ]
    return rows


def test_selected_model_forecasts(spark, small_dir):
    assert_rows(
        streams.stream_selected_forecast(spark, small_dir),
        expected_selected_forecasts(small_dir),
    )


def test_selected_model_forecasts_across_restarts(
    spark, awkward_dir, tmp_path, in_parts
):
    views = ViewStore(spark, f"{tmp_path}/views")
    history_df = read_stored_ticks(spark, awkward_dir)
    candidates = read_candidate_kernels(spark, awkward_dir)
    publish_best_models(history_df, candidates, views)
    in_parts(
        partial(
            forecasts.publish_with_chosen_models,
            history_df,
            candidates=candidates,
            views=views,
        )
    )
    result = views.load("projections").select(
        "series", "horizon", "model_id", "as_of", "prediction"
    )
    assert_rows(result, expected_selected_forecasts(awkward_dir))


def test_deduplication_across_restarts(spark, awkward_dir, tmp_path, in_parts):
    in_parts(partial(ticks.deduplicate, table_path=f"{tmp_path}/ticks"), order=shuffled)
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/ticks"),
        run_sql(awkward_dir, streams.STREAM_DEDUP_SQL),
    )


def assert_on_time_ticks_kept_once(result, data_dir):
    output_rows = list(to_pandas(result).itertuples(index=False, name=None))
    max_event_time = (
        read_table_as_pandas(data_dir, "live_ticks")
        .groupby("arrived_at")
        .ts.max()
        .cummax()
    )
    valid_ticks = brute.read_valid_ticks(data_dir, "live_ticks")
    on_time_ticks = valid_ticks[
        valid_ticks.ts
        > valid_ticks.arrived_at.map(max_event_time) - pd.Timedelta(hours=1)
    ]
    assert len(output_rows) == len(set(output_rows))
    assert set(zip(on_time_ticks.series, on_time_ticks.ts, on_time_ticks.rate)) <= set(
        output_rows
    )
    assert set(output_rows) <= set(
        zip(valid_ticks.series, valid_ticks.ts, valid_ticks.rate)
    )


def test_watermarked_deduplication(spark, small_dir):
    assert_on_time_ticks_kept_once(
        streams.stream_dedup_bounded(spark, small_dir), small_dir
    )


def test_watermarked_deduplication_evicts_old_state_and_reports_late_ticks(
    spark, awkward_dir, tmp_path, in_parts
):
    reports = in_parts(
        partial(ticks.deduplicate, table_path=f"{tmp_path}/ticks", lateness="1 hour")
    )
    assert_on_time_ticks_kept_once(spark.read.parquet(f"{tmp_path}/ticks"), awkward_dir)
    valid_ticks = brute.read_valid_ticks(awkward_dir, "live_ticks")
    arrival = read_table_as_pandas(awkward_dir, "live_ticks").arrived_at
    batch_ids = (valid_ticks.arrived_at - arrival.min()) // (
        (arrival.max() - arrival.min()) / 3 + pd.Timedelta(microseconds=1)
    )
    watermark = batch_ids.map(
        valid_ticks.ts.groupby(batch_ids).max().cummax().shift() - pd.Timedelta(hours=1)
    )
    _, late_in_second, late_in_third = (
        (valid_ticks.ts <= watermark).groupby(batch_ids).sum()
    )
    assert [report.rows_dropped_as_late for report in reports] == [
        0,
        late_in_second,
        late_in_third,
    ] and late_in_second + late_in_third >= 10
    state_timestamps = to_pandas(
        spark.read.format("statestore")
        .load(f"{tmp_path}/checkpoints/unique")
        .select("key.ts")
    ).ts
    assert state_timestamps.max() - state_timestamps.min() <= pd.Timedelta(hours=1)


@pytest.mark.parametrize("chosen", [None, 3])
def test_watermarked_state_partition_count_ignores_shuffle_partitions(
    spark, tmp_path, chosen
):
    make_ticks(spark, [("A", 60, 1), ("A", 60, 1), ("A", 120, 2)]).write.parquet(
        f"{tmp_path}/inbox"
    )
    stream = stream_parquet(spark, f"{tmp_path}/inbox", TICKS_SCHEMA)
    runner = Run(f"{tmp_path}/run", state_partitions=chosen)
    with settings(spark, {"spark.sql.shuffle.partitions": "500"}):
        ticks.deduplicate(stream, f"{tmp_path}/ticks", runner, lateness="1 hour")
        assert spark.conf.get("spark.sql.shuffle.partitions") == "500"
    operators = (
        spark.read.format("state-metadata").load(f"{tmp_path}/run/unique").collect()
    )
    assert {row.numPartitions for row in operators} == {
        chosen or spark.sparkContext.defaultParallelism
    }
    assert_rows(
        spark.read.parquet(f"{tmp_path}/ticks").select("rate"), [(1.0,), (2.0,)]
    )


def test_watermarked_state_recovers_from_snapshots_without_changelog(spark, tmp_path):
    for rows in ([("A", 60, 1)], [("A", 60, 1), ("A", 120, 2)]):
        make_ticks(spark, rows).write.mode("append").parquet(f"{tmp_path}/inbox")
        stream = stream_parquet(spark, f"{tmp_path}/inbox", TICKS_SCHEMA)
        ticks.deduplicate(
            stream, f"{tmp_path}/ticks", Run(f"{tmp_path}/run"), lateness="1 hour"
        )
    assert list(tmp_path.glob("run/**/*.zip")) and not list(
        tmp_path.glob("run/**/*.changelog")
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/ticks").select("rate"), [(1.0,), (2.0,)]
    )


def test_late_duplicates_are_all_counted_and_excluded_from_watermarked_hourly_view(
    spark, tmp_path
):
    view = ticks.HourlyView(spark, f"{tmp_path}/hourly", lateness="1 hour")
    reports = []
    for rows in (
        [("A", 36_000, 1)],
        [("A", 60, 7)] * 10 + [("A", 36_000, 1), ("A", 36_060, 3)],
    ):
        make_ticks(spark, rows).coalesce(1).write.mode("append").parquet(
            f"{tmp_path}/inbox"
        )
        stream = stream_parquet(spark, f"{tmp_path}/inbox", TICKS_SCHEMA)
        runner = Run(f"{tmp_path}/checkpoints")
        reports.append(
            ticks.deduplicate(stream, f"{tmp_path}/ticks", runner, lateness="1 hour")
        )
        view.run(stream, runner)
    assert [report.rows_dropped_as_late for report in reports] == [0, 10]
    assert_rows(view.read().drop("hour_start"), [("A", 2, 2.0, 3.0, 1.0)])


def test_hourly_view_across_restarts(
    spark, awkward_dir, tmp_path, in_parts, early_compaction
):
    view = ticks.HourlyView(spark, f"{tmp_path}/hourly")
    in_parts(view.run, order=shuffled)
    assert_same_rows(view.read(), run_sql(awkward_dir, streams.STREAM_HOURLY_STATS_SQL))


def assert_delays(result, data_dir):
    live_ticks = read_table_as_pandas(data_dir, "live_ticks")
    result = to_pandas(result)
    delay_micros = (live_ticks.arrived_at - live_ticks.ts) // pd.Timedelta(
        microseconds=1
    )
    delays_by_hour = dict(
        list(delay_micros.groupby(live_ticks.arrived_at.dt.floor("h")))
    )
    exact_stats = [
        (hour, len(delays), (delays > 3_600_000_000).sum(), delays.max())
        for hour, delays in delays_by_hour.items()
    ]
    assert_rows(result[["arrival_hour", "n", "n_over_hour", "max_delay"]], exact_stats)
    for row in result.itertuples():
        for quantile, estimate in ((0.5, row.p50), (0.95, row.p95), (0.99, row.p99)):
            assert_near_rank(
                delays_by_hour[row.arrival_hour], estimate, quantile, slack=0.002
            )


def test_arrival_delay_stats(spark, small_dir, awkward_dir, tmp_path, in_parts):
    assert_delays(streams.approx_arrival_delay(spark, small_dir), small_dir)
    monitor = ticks.DelayMonitor(spark, f"{tmp_path}/delays")
    in_parts(monitor.run, order=shuffled)
    assert_delays(monitor.read(), awkward_dir)


def test_sessions_across_restarts(spark, awkward_dir, tmp_path, in_parts):
    sessions = FeedSessions(spark, f"{tmp_path}/sessions")
    in_parts(sessions.run, "responses")
    assert_same_rows(
        sessions.read(), run_sql(awkward_dir, streams.STREAM_FEED_SESSIONS_SQL)
    )
    assert sessions.late().isEmpty()


def test_polls_before_open_session_are_reported_as_late(spark, tmp_path):
    sessions = FeedSessions(spark, f"{tmp_path}/sessions")
    for time in ("2024-03-01 12:00", "2024-03-01 09:00"):
        poll_df = spark.createDataFrame(
            [(1, "feed", "primary", utc(time), 200, None)], RESPONSES_SCHEMA
        )
        poll_df.write.mode("append").parquet(f"{tmp_path}/inbox")
        sessions.run(
            stream_parquet(spark, f"{tmp_path}/inbox", RESPONSES_SCHEMA),
            Run(f"{tmp_path}/checkpoints"),
        )
    assert list(to_pandas(sessions.read()).session_start.dt.hour) == [12]
    assert list(to_pandas(sessions.late()).session_start.dt.hour) == [9]


@pytest.mark.parametrize(
    ("reread_within", "order"), [(None, shuffled), ("1 hour", None)]
)
def test_normalization_across_restarts(
    spark, awkward_dir, tmp_path, in_parts, reread_within, order
):
    job = partial(
        quotes.normalize_stream,
        table_path=f"{tmp_path}/ticks",
        reread_within=reread_within,
    )
    in_parts(job, "stream_records", order)
    ticks_df = read_parquet(
        spark, f"{tmp_path}/ticks", quotes.NUMBERED_TICK_TABLE_SCHEMA
    )
    assert_same_rows(ticks_df, run_sql(awkward_dir, streams.STREAM_NORMALIZE_SQL))


def test_replay_across_restarts(spark, awkward_dir, tmp_path, in_parts):
    replay = quotes.Replay(spark, f"{tmp_path}/replay", START)
    in_parts(replay.run, "stream_records", shuffled)
    assert_same_rows(replay.read(), run_sql(awkward_dir, streams.STREAM_REPLAY_SQL))


def test_quarantine_across_restarts(spark, awkward_dir, tmp_path, in_parts):
    quarantine = quotes.Quarantine(spark, f"{tmp_path}/quarantine")
    in_parts(quarantine.run, "stream_records")
    expected = run_sql(awkward_dir, streams.STREAM_QUARANTINE_SQL)
    assert_same_rows(quarantine.outcomes(), expected)
    assert quarantine.ticks.read().count() == expected.n_ticks.sum()
    rejects = to_pandas(quarantine.rejects.read())
    assert len(rejects) == expected[expected.outcome != "ok"].n_records.sum()
    assert set(rejects.payload) <= set(
        read_table_as_pandas(awkward_dir, "stream_records").payload
    )


def canonicalize_json(text: str) -> str:
    return json.dumps(json.loads(text), sort_keys=True)


def count_accepted_bodies(data_dir) -> Counter:
    accepted_counts = Counter()
    for row in (
        read_table_as_pandas(data_dir, "responses")
        .query("status == 200")
        .dropna()
        .itertuples()
    ):
        try:
            accepted_counts[row.fetched_at.floor("h"), canonicalize_json(row.body)] += 1
        except json.JSONDecodeError:
            continue
    return accepted_counts


def count_lake_lines(lines: pd.DataFrame) -> Counter:
    assert all(len(line.splitlines()) == 1 for _, line in lines.itertuples(index=False))
    return Counter(
        (hour, canonicalize_json(line)) for hour, line in lines.itertuples(index=False)
    )


def test_ingest_and_archive_preserve_json_bodies(spark, data_dir):
    lines = to_pandas(streams.ingest_quotes(spark, data_dir))
    lake_lines = lines[lines.sink == "lake"]
    live_lines = lines[lines.sink == "live"]
    assert count_lake_lines(
        lake_lines[["arrival_hour", "quote_line"]]
    ) == count_accepted_bodies(data_dir)
    assert Counter(live_lines.quote_line) == Counter(lake_lines.quote_line)
    assert live_lines.arrival_hour.isna().all()
    assert count_lake_lines(
        to_pandas(storage.archive_raw(spark, data_dir))
    ) == count_accepted_bodies(data_dir)


def expected_overview_rows(data_dir):
    input_ticks = run_sql(data_dir, f"SELECT series, ts, rate FROM {RESPONSE_TICKS}")
    rows = []
    windows = brute.get_latest_windows(input_ticks)
    for name, series in brute.group_by_series(input_ticks).items():
        latest_tick = series.iloc[-1]
        daily_stats = series.rate[series.ts.dt.date == latest_tick.ts.date()].agg(
            ["mean", "max", "min"]
        )
        live_values = (
            latest_tick.ts,
            latest_tick.rate,
            brute.predict(windows[name].rate),
        )
        rows.append(
            (name, len(series), latest_tick.ts.date(), *daily_stats, *live_values)
        )
    return rows


def test_end_to_end_pipeline(spark, small_dir):
    assert_rows(
        streams.quotes_to_dashboard(spark, small_dir), expected_overview_rows(small_dir)
    )


def test_end_to_end_pipeline_across_restarts(spark, awkward_dir, tmp_path, in_parts):
    pages = in_parts(
        lambda responses_df, run: run_pipeline(responses_df, str(tmp_path)), "responses"
    )
    assert_rows(pages[-1], expected_overview_rows(awkward_dir))
    accepted_counts = count_accepted_bodies(awkward_dir)
    assert (
        count_lake_lines(to_pandas(lake.read_lake(spark, f"{tmp_path}/lake")))
        == accepted_counts
    )
    ok_response_count = (
        read_table_as_pandas(awkward_dir, "responses").status == 200
    ).sum()
    reason_counts_df = (
        spark.read.parquet(f"{tmp_path}/not_json").groupBy("reason").count()
    )
    assert_rows(
        reason_counts_df,
        [("malformed_json", ok_response_count - accepted_counts.total())],
    )


def test_processing_time_trigger_counts_only_non_empty_batches(spark, tmp_path):
    for second in range(2):
        make_ticks(spark, [("A", second, 1)]).coalesce(1).write.mode("append").parquet(
            f"{tmp_path}/inbox"
        )
    stream = stream_parquet(spark, f"{tmp_path}/inbox", TICKS_SCHEMA, files_per_cycle=1)
    runner = Run(f"{tmp_path}/checkpoints", every="1 second", seconds=6)
    assert (
        runner.execute(spark, copy=stream.writeStream.format("noop"))["copy"].cycles
        == 2
    )


def test_sink_failure_stops_all_queries(spark, tmp_path):
    def fail_batch(batch_df, batch_id):
        raise OSError("the disk is full")

    make_ticks(spark, [("A", 0, 1)]).write.parquet(f"{tmp_path}/inbox")
    stream = stream_parquet(spark, f"{tmp_path}/inbox", TICKS_SCHEMA)
    writers = {
        "healthy": stream.writeStream.format("noop"),
        "broken": stream.writeStream.foreachBatch(fail_batch),
    }
    with pytest.raises(StreamingQueryException, match="the disk is full"):
        Run(f"{tmp_path}/checkpoints", every="1 second").execute(spark, **writers)
    assert not spark.streams.active
