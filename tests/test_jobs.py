"""Test that batch jobs are idempotent, recover from failures and leave unaffected date partitions unchanged."""

import json
import shutil
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from rateloom import files, session
from rateloom.cli import main
from rateloom.operators.normalize import with_calendar_columns
from rateloom.operators.recent import latest_windows, window_rows
from rateloom.operators.rolling import build_feature_table
from rateloom.plans import normalize, publish, refresh, serve
from rateloom.queries import refresh as refresh_queries
from rateloom.queries import storage
from rateloom.queries.common import LAKE_TICKS, live_ticks, read_stored_ticks
from rateloom.queries.views import NIGHTLY_REFRESH_SQL
from rateloom.schemas import TICK_KEY
from rateloom.sources import lake, tables, tick_log
from rateloom.sources.inputs import read_table
from rateloom.sources.tables import tick_table
from rateloom.sources.views import (
    RETAINED_VERSIONS_SETTING,
    UnknownViewError,
    ViewStore,
)
from tests.helpers import (
    assert_rows,
    assert_same_rows,
    make_ticks,
    row_traffic,
    run_sql,
    settings,
    read_table_as_pandas,
)

SECONDS_PER_DAY = 86_400


def list_data_files(table_path) -> set[Path]:
    return set(Path(table_path).glob("date=*/*.parquet"))


def test_failed_publish_preserves_previous_view_version(spark, tmp_path):
    views = ViewStore(spark, str(tmp_path))
    for size in (1, 2, 3):
        views.publish("numbers", spark.range(size))
    with pytest.raises(Exception, match="midway"):
        views.publish(
            "numbers",
            spark.range(1).select(F.raise_error("midway").cast("int").alias("id")),
        )
    assert views.load("numbers").count() == 3
    views.upsert("numbers", spark.range(2, 5), ["id"])
    assert_same_rows(views.load("numbers"), spark.range(5))


def test_loaded_view_stays_readable_within_version_retention(spark, tmp_path):
    views = ViewStore(spark, str(tmp_path))
    with settings(spark, {RETAINED_VERSIONS_SETTING: "4"}):
        views.publish("numbers", spark.range(1))
        loaded_df = views.load("numbers")
        for size in (2, 3, 4):
            views.publish("numbers", spark.range(size))
        assert loaded_df.count() == 1
        views.publish("numbers", spark.range(5))
    assert (
        views.load("numbers").count(),
        len(list((tmp_path / "numbers").iterdir())),
    ) == (5, 4)


def test_projections_page_is_consistent_when_read_mid_cycle(spark, tmp_path):
    views = ViewStore(spark, str(tmp_path))
    publish.publish_projections(make_ticks(spark, [("A", 0, 1)]), views)
    views.publish(
        "window",
        window_rows(latest_windows(make_ticks(spark, [("A", 0, 1), ("A", 60, 500)]))),
    )
    page_df = serve.projections_page(views).select(
        F.unix_seconds("as_of"), "latest_rate", "prediction", "is_current"
    )
    assert_rows(page_df, [(0, 1.0, 1.0, False)] * 3)


def test_replace_drops_old_partitions_only_after_successful_write(
    spark, tmp_path, monkeypatch
):
    table = tick_table(spark, f"{tmp_path}/ticks")
    original_write = tables.write_parquet
    table.replace(
        with_calendar_columns(
            make_ticks(spark, [("A", 0, 1), ("A", SECONDS_PER_DAY, 2)])
        )
    )
    new_df = with_calendar_columns(
        make_ticks(spark, [("A", SECONDS_PER_DAY, 3), ("A", 2 * SECONDS_PER_DAY, 4)])
    )

    def fail_in_final_stage(df, *args, **options):
        original_write(
            df.withColumn("rate", F.raise_error("disk full").cast("double")),
            *args,
            **options,
        )

    with monkeypatch.context() as patch, pytest.raises(Exception, match="disk full"):
        patch.setattr(tables, "write_parquet", fail_in_final_stage)
        table.replace(new_df)
    assert_rows(table.read().select("rate"), [(1.0,), (2.0,)])
    table.replace(new_df)
    assert_same_rows(table.read(), new_df)
    table.replace(new_df.where("rate > 9"))
    assert table.read().isEmpty()


def test_unknown_view_raises_error(spark, tmp_path):
    views = ViewStore(spark, str(tmp_path))
    views.publish("last_day", spark.range(1))
    for name in ("weekly", "../last_day"):
        with pytest.raises(UnknownViewError):
            views.load(name)
    with pytest.raises(UnknownViewError):
        serve.high_low_page(views, ["last_day"])


def test_upsert_recovers_from_failed_partition_overwrite(spark, tmp_path, monkeypatch):
    table = tick_table(spark, f"{tmp_path}/ticks")
    original_write = tables.write_parquet
    table.replace(
        with_calendar_columns(
            make_ticks(
                spark,
                [("A", 0, 1), ("A", SECONDS_PER_DAY, 2), ("B", SECONDS_PER_DAY, 3)],
            )
        )
    )

    def fail_during_overwrite(df, path, *args, **options):
        if options.get("partitionOverwriteMode") == "dynamic":
            shutil.rmtree(f"{path}/date=1970-01-02")
            raise OSError("power cut")
        original_write(df, path, *args, **options)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(tables, "write_parquet", fail_during_overwrite)
        table.upsert(
            with_calendar_columns(make_ticks(spark, [("A", SECONDS_PER_DAY, 20)])),
            ["series", "ts"],
        )
    table.upsert(
        with_calendar_columns(make_ticks(spark, [("C", SECONDS_PER_DAY, 4)])),
        ["series", "ts"],
    )
    assert_rows(
        table.read().select("series", "rate"),
        [("A", 1.0), ("A", 20.0), ("B", 3.0), ("C", 4.0)],
    )


def test_merge_is_incremental_and_idempotent(spark, awkward_dir, tmp_path):
    merged = refresh.MergedTicks(spark, f"{tmp_path}/ticks")
    live_df = live_ticks(spark, awkward_dir)
    merged.store_history(read_stored_ticks(spark, awkward_dir))
    unaffected_files = {
        path for path in list_data_files(merged.table.path) if "2023-12-31" in str(path)
    }
    merged.merge(
        live_df.where(F.col("arrived_at") > F.col("ts") + F.expr("INTERVAL 30 SECONDS"))
    )
    merged.merge(live_df)
    assert_same_rows(
        merged.table.read().drop("date"),
        run_sql(awkward_dir, refresh_queries.MERGE_TICKS_SQL),
    )
    assert unaffected_files and unaffected_files <= list_data_files(merged.table.path)


def test_backfill_is_idempotent_and_preserves_existing_files(
    spark, awkward_dir, tmp_path
):
    path, files_after_run = f"{tmp_path}/ticks", []
    tick_table(spark, path).replace(
        with_calendar_columns(read_stored_ticks(spark, awkward_dir))
    )
    original_files = list_data_files(path)
    for _ in range(2):
        refresh.backfill(
            read_table(spark, awkward_dir, "lake_lines"), path, f"{tmp_path}/quarantine"
        )
        files_after_run.append(list_data_files(path))
    assert original_files < files_after_run[0] == files_after_run[1]
    expected_rejects = run_sql(
        awkward_dir,
        f"SELECT line_text, series, reason FROM ({storage.QUARANTINE_LAKE_SQL})",
    )
    assert_same_rows(spark.read.parquet(f"{tmp_path}/quarantine"), expected_rejects)


def test_daily_view_deduplicates_overlapping_batches(spark, awkward_dir, tmp_path):
    view = refresh.DailyView(read_stored_ticks(spark, awkward_dir), str(tmp_path))
    live_df = live_ticks(spark, awkward_dir)
    view.publish()
    for batch_df in (
        live_df.where(F.col("series") != "EUR"),
        live_df.where(F.col("series") != "NEW"),
        live_df.limit(0),
    ):
        view.apply(batch_df)
    assert_same_rows(
        view.table.read(), run_sql(awkward_dir, refresh_queries.REFRESH_DAILY_VIEW_SQL)
    )


def test_incremental_features_match_rebuild_for_multi_day_window_frames(
    spark, tmp_path
):
    history_df = make_ticks(
        spark, [("A", step * SECONDS_PER_DAY // 5, step % 7) for step in range(150)]
    )
    first_batch_df = make_ticks(
        spark,
        [
            ("A", 10 * SECONDS_PER_DAY, -1),
            ("A", 20 * SECONDS_PER_DAY - 1, 50),
            ("A", 0, 0),
            ("B", 12 * SECONDS_PER_DAY, 1),
        ],
    )
    second_batch_df = make_ticks(
        spark, [("A", 10 * SECONDS_PER_DAY + 1, 9), ("B", 25 * SECONDS_PER_DAY, 2)]
    )
    store = refresh.FeatureStore(spark, f"{tmp_path}/features", fold_every=3)
    store.rebuild(history_df)
    original_files = list_data_files(f"{tmp_path}/features")
    assert store.apply(first_batch_df).count() == 2 * 32 + 1
    assert store.apply(first_batch_df).isEmpty()
    assert_same_rows(
        store.read().drop("date"),
        build_feature_table(history_df.union(first_batch_df), distinct=True).drop(
            "day", "hour"
        ),
    )
    assert list_data_files(f"{tmp_path}/features") == original_files
    store.apply(second_batch_df)
    rebuilt_df = build_feature_table(
        history_df.union(first_batch_df).union(second_batch_df), distinct=True
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/features").drop("date"),
        rebuilt_df.drop("day", "hour"),
    )


def test_feature_rebuild_shuffles_few_rows_and_writes_one_file_per_partition(
    spark, tmp_path
):
    columns = (
        "string(id % 5) AS series",
        "timestamp_seconds(id div 5 * 60) AS ts",
        "sqrt(id) AS rate",
    )
    history_df = spark.range(50_000).selectExpr(*columns)
    store = refresh.FeatureStore(spark, f"{tmp_path}/features")
    with row_traffic(spark) as row_counts:
        store.rebuild(history_df)
    assert row_counts["shuffled"] < 500
    assert len(list(tmp_path.glob("features/date=*/*.parquet"))) == 7
    assert_same_rows(
        store.read().drop("date"),
        build_feature_table(history_df, distinct=True).drop("day", "hour"),
    )


@pytest.mark.parametrize("scope", ["series", "day_hour"])
def test_partitioning_features_by_date_preserves_rows(spark, data_dir, scope):
    ticks_df = read_stored_ticks(spark, data_dir)
    assert_same_rows(
        build_feature_table(ticks_df, scope, steps=3, by_date=True),
        build_feature_table(ticks_df, scope, steps=3),
    )


def test_relational_tables_join_losslessly(spark, data_dir):
    ticks = run_sql(
        data_dir,
        f"SELECT line_id, series, ts, rate, line_text FROM {LAKE_TICKS} ORDER BY ts, line_id",
    )
    descriptions = [
        json.loads(tick.line_text)["bpi"][tick.series].get("description")
        for tick in ticks.itertuples()
    ]
    latest_descriptions = {
        series: text
        for series, text in zip(ticks.series, descriptions)
        if isinstance(text, str)
    }
    expected = ticks.drop(columns="line_text").assign(
        description=ticks.series.map(latest_descriptions.get)
    )
    assert_same_rows(storage.normalize_relational(spark, data_dir), expected)


def test_relational_validation_reports_integrity_violations(spark, tmp_path):
    rates = [(1, "A", 1.0), (1, "A", 2.0), (2, "A", 3.0)]
    rows_by_table = {
        "quotes": [(1, None)],
        "rates": rates,
        "currencies": [("A", None)] * 2,
    }
    for name, schema in normalize.RELATIONAL_TABLES.items():
        spark.createDataFrame(rows_by_table[name], schema).write.parquet(
            f"{tmp_path}/{name}"
        )
    with pytest.raises(
        normalize.IntegrityError,
        match="a currency is .*; a quote is .*; a rate is repeated",
    ):
        normalize.validate_relational(spark, str(tmp_path))


def test_imported_and_rejected_counts_sum_to_input_count(spark, awkward_dir, tmp_path):
    tick_log.append_lines(
        read_table(spark, awkward_dir, "tick_log"), f"{tmp_path}/logs"
    )
    reject_counts = normalize.import_logs(
        spark, f"{tmp_path}/logs", f"{tmp_path}/ticks", f"{tmp_path}/quarantine"
    )
    assert (
        dict(
            spark.read.parquet(f"{tmp_path}/quarantine")
            .groupBy("reason")
            .count()
            .collect()
        )
        == reject_counts
    )
    imported_count = tick_table(spark, f"{tmp_path}/ticks").read().count()
    assert imported_count + sum(reject_counts.values()) == len(
        read_table_as_pandas(awkward_dir, "tick_log")
    )


def test_reads_lake_without_hive_style_partitions(spark, tmp_path):
    hour_dir = tmp_path / "2024/03/01/00"
    hour_dir.mkdir(parents=True)
    (hour_dir / "delivery").write_text("{}\n\n[]\n")
    assert_rows(lake.read_lines(spark, str(tmp_path)), [("{}",), ("",), ("[]",)])


def test_scratch_scope_deletes_its_files_on_exit(spark):
    with session.scratch_scope(spark):
        (scoped_file,) = session.materialize(
            spark.range(1, numPartitions=1)
        ).inputFiles()
    (unscoped_file,) = session.materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert (files.exists(spark, scoped_file), files.exists(spark, unscoped_file)) == (
        False,
        True,
    )


def test_scratch_dir_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda self, key, default: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.create_scratch_dir(spark, "anything")


class TestCommandLine:
    @pytest.fixture
    def run(self, spark, awkward_dir, tmp_path, capsys):
        def run_command(command: str) -> str:
            main(command.format(data=awkward_dir, out=tmp_path).split())
            return capsys.readouterr().out

        return run_command

    def test_nightly_job_recovers_from_partial_run(
        self, spark, awkward_dir, tmp_path, run
    ):
        lake.append_to_lake(
            read_table(spark, awkward_dir, "lake_lines"), f"{tmp_path}/lake"
        )
        assert (tmp_path / "lake/year=2024/month=02/day=29/hour=23").is_dir()
        path_args = (
            "--lake {out}/lake --table {out}/ticks --quarantine {out}/quarantine"
        )
        run(f"normalize-lake {path_args}")
        run(f"nightly {path_args} --views {{out}}/views --scope day_hour --fan-out")
        views = ViewStore(spark, f"{tmp_path}/views")
        assert_same_rows(
            serve.load_batch_views(views), run_sql(awkward_dir, NIGHTLY_REFRESH_SQL)
        )
        assert "periods_from_now" in run("page high-low --views {out}/views")
        run(
            "extremes 2024-03-01 2024-03-01 --table {out}/ticks --views {out}/views --output {out}/extremes"
        )
        assert tables.collect_distinct_dates(
            spark.read.parquet(f"{tmp_path}/extremes")
        ) == [date(2024, 3, 1)]
        run(
            "select-models --table {out}/ticks --candidates {data}/kernel_candidates.parquet --views {out}/views"
        )
        assert_rows(views.load("models").select("series"), [("EUR",), ("USD",)])

    def test_single_currency_pipeline_from_compacted_lake_to_view(
        self, spark, awkward_dir, tmp_path, run
    ):
        lake.append_deliveries(
            read_table(spark, awkward_dir, "lake_lines"), f"{tmp_path}/lake"
        )
        assert "files_before" in run("compact --folder {out}/lake")
        run(
            "nightly --lake {out}/lake --table {out}/ticks --quarantine {out}/bad --views {out}/views --currencies EUR"
        )
        expected = run_sql(
            awkward_dir, f"{storage.NORMALIZE_LAKE_SQL} WHERE series = 'EUR'"
        )
        assert_same_rows(tick_table(spark, f"{tmp_path}/ticks").read(), expected)
        assert "|hourly   |EUR   |0 " in run(
            "page --view hourly --series EUR --views {out}/views"
        )
        assert "|hourly" not in run(
            "page --view hourly --series USD --views {out}/views"
        )

    def test_log_ticks_appends_to_existing_logs(
        self, spark, awkward_dir, tmp_path, run
    ):
        for _ in range(2):
            run("log-ticks --responses {data}/responses.parquet --logs {out}/logs")
        run(
            "import-logs --logs {out}/logs/log=x555344 --series USD --table {out}/ticks --quarantine {out}/quarantine"
        )
        duplicated_ticks_sql = f"SELECT unnest(['USD', 'USD']) AS series, ts, rate FROM ({storage.LOG_USD_TICKS_SQL})"
        expected = run_sql(awkward_dir, duplicated_ticks_sql)
        assert_same_rows(
            tick_table(spark, f"{tmp_path}/ticks").read().select(*TICK_KEY), expected
        )

    def test_consumer_reads_ingest_output_and_reports_cycle_count(self, run):
        run(
            "ingest --responses {data}/responses.parquet --lake {out}/lake --channel {out}/channel"
            " --quarantine {out}/not_json --checkpoints {out}/ingest"
        )
        command = (
            "consume --channel {out}/channel --views {out}/views --quarantine {out}/rejects"
            " --checkpoints {out}/checkpoints --start 2024-03-01T00:00"
        )
        assert run(command) == "Successful cycles: 1\n"
        assert run(command) == "Successful cycles: 0\n"
        assert "10-min" in run("page projections --views {out}/views")
        assert "periods_from_now" in run("page window --views {out}/views")
