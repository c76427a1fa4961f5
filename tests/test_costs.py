"""Check how many rows the jobs read, shuffle and write."""

from itertools import pairwise

import pytest

from rateloom.models.kernel import Kernel
from rateloom.operators import arrivals, recent, views
from rateloom.operators.blocks import BLOCK_ROWS_SETTING
from rateloom.plans import publish
from rateloom.schemas import LIVE_TICKS_SCHEMA
from rateloom.sources.inputs import stream_parquet
from rateloom.sources.views import ViewStore
from rateloom.streaming.accuracy import AccuracyMonitor
from rateloom.streaming.runner import Run
from rateloom.streaming.ticks import HourlyView
from tests.helpers import row_traffic, settings

SERIES, TICKS_EACH = 10, 100_000
ROWS = SERIES * TICKS_EACH


@pytest.fixture(scope="module")
def table(spark, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("costs") / "ticks")
    columns = (
        f"string(id % {SERIES}) AS series",
        f"timestamp_seconds(id div {SERIES} * 60) AS ts",
        "sqrt(id) AS rate",
    )
    spark.range(ROWS).selectExpr(*columns).write.parquet(path)
    return path


def test_latest_rows_does_not_shuffle_old_history(spark, table):
    with row_traffic(spark) as metrics:
        output_count = len(
            recent.latest_rows(spark.read.parquet(table), recent.WEEK_TICKS).toArrow()
        )
    hours = ROWS // 60
    assert output_count == SERIES * recent.WEEK_TICKS
    assert output_count <= metrics["shuffled"] < 1.05 * (output_count + 2 * hours)


def test_batch_views_scan_ticks_twice(spark, table, tmp_path):
    with row_traffic(spark) as metrics:
        publish.publish_batch_views(
            spark, table, str(tmp_path), scope="day_hour", fan_out=True
        )
    assert ROWS < metrics["read"] < 2.2 * ROWS


def test_model_selection_scans_ticks_twice_when_series_are_split(
    spark, table, tmp_path
):
    with settings(spark, {BLOCK_ROWS_SETTING: "10000"}), row_traffic(spark) as metrics:
        publish.publish_best_models(
            spark.read.parquet(table), {1: Kernel()}, ViewStore(spark, str(tmp_path))
        )
    assert ROWS < metrics["read"] < 2.01 * ROWS


def test_fan_out_for_skewed_timestamp_is_spread_across_tasks(spark):
    skewed_ticks = spark.range(1_000).selectExpr(
        "'A' AS series", "timestamp_seconds(0) AS ts", "double(id) AS rate"
    )
    rows_per_task = (
        views.recent_rolling_means(skewed_ticks, fan_out=True)
        .selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
    )
    sizes = [size for _, size in rows_per_task.collect()]
    assert sum(sizes) == 1_000**2 and len(sizes) >= min(
        spark.sparkContext.defaultParallelism, 2
    )


@pytest.mark.parametrize("window", [60, 600])
def test_arrival_blocks_stay_bounded_when_every_row_needs_its_own_window(spark, window):
    time_columns = (
        "timestamp_seconds(id) AS arrived_at",
        "timestamp_seconds(id ^ 15) AS ts",
    )
    out_of_order_ticks = spark.range(ROWS).selectExpr(
        "'A' AS series", *time_columns, "sqrt(id) AS rate"
    )
    sizes = (
        arrivals._build_arrival_blocks(out_of_order_ticks, window)
        .rows.groupBy("block")
        .count()
        .collect()
    )
    assert max(size for _, size in sizes) * window <= 8_000_000


@pytest.mark.parametrize("job_type", [HourlyView, AccuracyMonitor])
def test_micro_batch_cost_does_not_grow_with_history(spark, tmp_path, job_type):
    """Run twenty micro-batches covering five days, with 10% of the ticks arriving late.

    Each batch also reads the previous batch's output, so its baseline must match in both current and previous batch length.
    """
    job = job_type(spark, f"{tmp_path}/output")
    batch_metrics = []
    for start_hour, end_hour in pairwise([0, 2, 4, *range(6, 91, 6), 122, 124, 126]):
        ticks = spark.range(start_hour * 60, end_hour * 60, numPartitions=1).selectExpr(
            "explode(array('A', 'B', 'C')) AS series",
            "timestamp_seconds(86400 + 60 * id - if(id % 10 = 0, 1801, 0)) AS ts",
            "sqrt(id) AS rate",
            "timestamp_seconds(86400 + 60 * id) AS arrived_at",
        )
        ticks.write.mode("append").parquet(f"{tmp_path}/inbox")
        with row_traffic(spark) as metrics:
            job.run(
                stream_parquet(spark, f"{tmp_path}/inbox", LIVE_TICKS_SCHEMA),
                Run(f"{tmp_path}/checkpoints"),
            )
        batch_metrics.append(metrics)
    for baseline_batch, later_batch in ((1, 19), *((4, i) for i in range(5, 17))):
        assert all(
            0
            < batch_metrics[later_batch][metric]
            <= 1.2 * batch_metrics[baseline_batch][metric]
            for metric in ("read", "written")
        ), str(batch_metrics)
