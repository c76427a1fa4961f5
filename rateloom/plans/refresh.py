"""Incremental jobs that apply new and late ticks to stored tables, rewriting only the affected date partitions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rateloom.functions.clock import timestamp_from_date_hour, utc_date
from rateloom.operators import normalize, rolling, summaries
from rateloom.plans.normalize import parse_lines, write_quarantine
from rateloom.schemas import TICK_KEY, TICK_TABLE_SCHEMA, TICKS_SCHEMA
from rateloom.session import (
    cached,
    default_settings,
    materialize_lookup_table,
    materialize,
)
from rateloom.sources.inputs import create_empty_df
from rateloom.sources.tables import DatePartitionedTable, collect_distinct_dates
from rateloom.sources.views import ViewStore

_DATED_TICKS_SCHEMA = f"{TICKS_SCHEMA}, date date"
_DATED_FEATURES_SCHEMA = (
    f"{TICKS_SCHEMA}, rolling_mean double, rolling_std double, target double, date date"
)

# Packed ticks expand to about 10x their shuffle size in the task that sorts their features into date partitions.
_REBUILD_SETTINGS = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "24m"}


class MergedTicks:
    """Deduplicated table of historical and live ticks that records each tick's origin and first arrival time."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = DatePartitionedTable(
            spark,
            path,
            f"{TICKS_SCHEMA}, origin string, first_arrived_at timestamp, date date",
        )

    def store_history(self, ticks: DataFrame) -> None:
        history_columns = {
            "origin": F.lit("history"),
            "first_arrived_at": F.lit(None).cast("timestamp"),
        }
        self.table.replace(
            _distinct_ticks_with_date(ticks).withColumns(history_columns)
        )

    def merge(self, live_ticks: DataFrame) -> None:
        live = live_ticks.select(
            *TICK_KEY,
            F.col("arrived_at").alias("first_arrived_at"),
            utc_date("ts").alias("date"),
        )
        self.table.recover()
        combined = self.table.read(collect_distinct_dates(live)).unionByName(
            live.withColumn("origin", F.lit("live"))
        )
        in_history = F.bool_or(F.col("origin") != "live")
        first_arrival = F.min("first_arrived_at")
        origin = (
            F.when(first_arrival.isNull(), "history")
            .when(in_history, "both")
            .otherwise("live")
        )
        merged = combined.groupBy(*TICK_KEY, "date").agg(
            origin.alias("origin"), first_arrival.alias("first_arrived_at")
        )
        self.table.replace_dates(merged)


def backfill(lake_lines: DataFrame, table_path: str, quarantine_path: str) -> None:
    """Append distinct lake ticks missing from the tick table, flagged ``backfilled``. Existing files are untouched."""
    table = _backfilled_table(lake_lines.sparkSession, table_path)
    with cached(parse_lines(lake_lines.select("line_text"))) as quotes:
        write_quarantine(
            normalize.extract_rejects(quotes, keep=["line_text"]), quarantine_path
        )
        incoming = normalize.extract_ticks(quotes).withColumn("date", utc_date("ts"))
        missing = _find_missing_ticks(
            incoming, table.read(collect_distinct_dates(incoming))
        )
        table.append(
            normalize.with_calendar_columns(missing).withColumn(
                "backfilled", F.lit(True)
            )
        )


def backfill_report(spark: SparkSession, table_path: str) -> DataFrame:
    """Return existing and backfilled row counts per series and date, with rate statistics over all rows."""
    _, *rate_aggs = summaries.rate_aggregates()
    by_day = _backfilled_table(spark, table_path).read().groupBy("series", "date")
    added_count = F.count("backfilled")
    return by_day.agg(
        (F.count("*") - added_count).alias("rows_before"),
        added_count.alias("rows_added"),
        *rate_aggs,
    )


class DailyView:
    """Daily aggregates of a tick history, updated incrementally from batches of live ticks.

    Ticks missing from the history are stored in a side table, and each affected day is recomputed from both sources.
    No running totals are kept, so applying a batch is idempotent.
    """

    def __init__(self, history: DataFrame, path: str):
        columns = "series string, date date, n bigint, mean_rate double, max_rate double, min_rate double"
        self.table = DatePartitionedTable(
            history.sparkSession, f"{path}/daily", f"{columns}, change_kind string"
        )
        self._added = DatePartitionedTable(
            history.sparkSession, f"{path}/added_ticks", _DATED_TICKS_SCHEMA
        )
        self._history = history.select(*TICK_KEY, utc_date("ts").alias("date"))

    def publish(self) -> None:
        """Rebuild the view from the history, discarding any previously added ticks."""
        if not self._added.is_empty():
            self._added.replace(self._history.limit(0))
        self.table.replace(
            summaries.daily_stats(self._history).withColumn(
                "change_kind", F.lit("unchanged")
            )
        )

    def apply(self, batch: DataFrame) -> None:
        incoming = batch.select(*TICK_KEY, utc_date("ts").alias("date"))
        if not (dates := collect_distinct_dates(incoming)):
            return
        history = self._history.filter(
            (F.col("ts") >= timestamp_from_date_hour(F.lit(min(dates))))
            & F.col("date").isin(dates)
        )
        self._added.append(
            _find_missing_ticks(incoming, history.unionByName(self._added.read(dates)))
        )
        added = self._added.read(dates).withColumn("is_added", F.lit(True))
        by_day = history.unionByName(added, allowMissingColumns=True).groupBy(
            "series", "date"
        )
        change_kind = F.when(F.count("is_added") == F.count("*"), "inserted").when(
            F.count("is_added") > 0, "updated"
        )
        recomputed = by_day.agg(
            *summaries.rate_aggregates(), change_kind.alias("change_kind")
        )
        with cached(recomputed.filter(F.col("change_kind").isNotNull())) as changes:
            self.table.upsert(changes, ["series", "date"])


class FeatureStore:
    """Feature table of deduplicated ticks, updated incrementally with new and late ticks to match a full rebuild.

    Late ticks touch many date partitions, and rewriting those for all series would write far more data than a batch
    contains. Changed rows are therefore upserted into a small overlay, which ``read`` merges with the base table and
    which is compacted into it every ``fold_every`` batches.
    """

    def __init__(self, spark: SparkSession, path: str, fold_every: int = 20):
        self._table = DatePartitionedTable(spark, path, _DATED_FEATURES_SCHEMA)
        self._beside = ViewStore(spark, f"{path}/_beside")
        self._fold_every = fold_every

    def rebuild(self, ticks: DataFrame) -> None:
        features = rolling.build_feature_table(ticks, distinct=True, by_date=True)
        with default_settings(self._table.spark, _REBUILD_SETTINGS):
            self._table.replace(
                features.withColumn("date", utc_date("ts")), gathered=True
            )
        self._beside.publish(
            "day_counts", _count_by_series_and_date(self._table.read())
        )
        self._clear_overlay()

    def read(self) -> DataFrame:
        self._table.recover()
        overlay = self._beside.load("overlay")
        return (
            self._table.read()
            .join(overlay, list(TICK_KEY), "left_anti")
            .unionByName(overlay)
        )

    def apply(self, batch: DataFrame) -> DataFrame:
        """Upsert the rows created or affected by the batch's new ticks, and return them with an ``is_new`` flag."""
        self._table.recover()
        incoming = batch.select(*TICK_KEY, utc_date("ts").alias("date"))
        changes = materialize(
            rolling.changed_features(self._around(incoming), incoming)
        )
        self._beside.upsert(
            "overlay",
            changes.drop("is_new").withColumn("date", utc_date("ts")),
            TICK_KEY,
        )
        if self._beside.version("overlay") % (self._fold_every + 1) == 0:
            self.fold()
        return changes

    def fold(self) -> None:
        """Compact the overlay into the base table. Safe to interrupt, as reads use the overlay until it is cleared."""
        overlay = self._beside.load("overlay")
        self._table.upsert(overlay, TICK_KEY)
        self._beside.upsert(
            "day_counts",
            _count_by_series_and_date(
                self._table.read(collect_distinct_dates(overlay))
            ),
            ["date"],
        )
        self._clear_overlay()

    def _clear_overlay(self) -> None:
        self._beside.publish(
            "overlay", create_empty_df(self._table.spark, _DATED_FEATURES_SCHEMA)
        )

    def _around(self, incoming: DataFrame) -> DataFrame:
        """Read stored ticks for each series' incoming dates, plus enough adjacent dates to cover a full window frame.

        Dates are selected using the daily row counts. An undercount is safe because it only widens the range.
        """
        overlay = self._beside.load("overlay")
        counts = self._beside.load("day_counts").unionByName(
            _count_by_series_and_date(overlay)
        )
        flagged_counts = counts.unionByName(
            incoming.select("series", "date", F.lit(0).alias("n"))
        )
        days = flagged_counts.groupBy("series", "date").agg(
            F.max("n").alias("n"), (F.min("n") == 0).alias("offered")
        )
        in_range = F.col("offered")
        for order in (F.asc("date"), F.desc("date")):
            window = Window.partitionBy("series").orderBy(order)
            running_count = F.sum("n").over(window)
            ticks_between = (
                running_count
                - F.col("n")
                - F.max(F.when(F.col("offered"), running_count)).over(window)
            )
            in_range |= ticks_between <= rolling.PRECEDING_TICKS
        required_days = materialize_lookup_table(
            days.withColumn("needed", in_range)
            .filter("needed")
            .select("series", "date")
        )
        return (
            self._table.read(collect_distinct_dates(required_days))
            .unionByName(overlay)
            .join(required_days, ["series", "date"], "left_semi")
        )


def _count_by_series_and_date(df: DataFrame) -> DataFrame:
    return df.groupBy("series", "date").agg(F.count("*").alias("n"))


def _backfilled_table(spark: SparkSession, path: str) -> DatePartitionedTable:
    return DatePartitionedTable(spark, path, f"{TICK_TABLE_SCHEMA}, backfilled boolean")


def _distinct_ticks_with_date(ticks: DataFrame) -> DataFrame:
    return ticks.select(*TICK_KEY).distinct().withColumn("date", utc_date("ts"))


def _find_missing_ticks(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return distinct incoming ticks not in ``existing``. Unlike an anti-join, this deduplicates before the shuffle."""
    combined = incoming.select(*TICK_KEY, F.lit(False).alias("known")).union(
        existing.select(*TICK_KEY, F.lit(True))
    )
    ticks = combined.groupBy(*TICK_KEY).agg(F.bool_or("known").alias("known"))
    return ticks.filter(~F.col("known")).select(*TICK_KEY, utc_date("ts").alias("date"))
