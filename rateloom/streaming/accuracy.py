"""Forecast history and accuracy monitoring for the live pipeline."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rateloom.functions.clock import HOUR, MINUTE, period_number, period_start, utc_date
from rateloom.models.kernel import HORIZONS
from rateloom.operators.arrivals import CYCLE_FORECASTS_SCHEMA, cycle_forecasts
from rateloom.operators.normalize import filter_finite_ticks
from rateloom.operators.recent import WINDOW_TICKS
from rateloom.session import cached
from rateloom.sources.tables import BatchLog, DatePartitionedTable
from rateloom.sources.views import ViewStore
from rateloom.streaming.runner import COMPACT_EVERY, QueryReport, Run, update_sink
from rateloom.streaming.windows import is_from_prior_window, with_prior_windows

# A ledger row is either an actual (truth) or a forecast (cycle_start, horizon and prediction).
_LEDGER = (
    "series string, hour bigint, minute timestamp, truth struct<ts: timestamp, rate: double>, "
    "cycle_start timestamp, horizon bigint, prediction double, batch_id bigint, date date"
)

# Squared errors are summed in separate magnitude buckets, each spanning this many powers of two.
_MAGNITUDE_BITS = 8


class ForecastHistory:
    """A log of each minute's forecasts as they were issued. Micro-batches must arrive in ``arrived_at`` order."""

    def __init__(self, spark: SparkSession, path: str):
        self._log = BatchLog(spark, path, f"series string, {CYCLE_FORECASTS_SCHEMA}")

    def run(self, ticks: DataFrame, run: Run) -> QueryReport:
        writer = update_sink(
            with_prior_windows(filter_finite_ticks(ticks), WINDOW_TICKS), self._write
        )
        return run.execute(ticks.sparkSession, cycles=writer)["cycles"]

    def read(self) -> DataFrame:
        """Read the forecasts, keeping the latest version when a minute spans several micro-batches."""
        grouped = self._log.read().groupBy("series", "cycle_start", "horizon")
        return grouped.agg(
            *(
                F.max_by(name, "batch_id").alias(name)
                for name in ("as_of", "n", "prediction")
            )
        )

    def _write(self, arrivals: DataFrame, batch_id: int) -> None:
        self._log.write(
            cycle_forecasts(arrivals).filter(~is_from_prior_window("cycle_start")),
            batch_id,
        )


class AccuracyMonitor:
    """Track the RMSE of issued forecasts against actual rates. Micro-batches must arrive in ``arrived_at`` order.

    An append-only ledger stores each forecast under its target minute, and each minute's last tick as the actual. A
    late tick can revise an actual at any time, so each cycle scores the affected minutes with and without its own
    entries and adds the delta to running totals. Cost therefore scales with the input, not the history. Totals are
    bucketed by order of magnitude, so that retracting a huge error leaves no rounding error in the sum of small ones.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._ledger = DatePartitionedTable(spark, f"{root}/ledger", _LEDGER)
        self._views = ViewStore(spark, root)

    def run(self, ticks: DataFrame, run: Run) -> QueryReport:
        writer = update_sink(
            with_prior_windows(filter_finite_ticks(ticks), WINDOW_TICKS), self._update
        )
        return run.execute(ticks.sparkSession, accuracy=writer)["accuracy"]

    def read(self) -> DataFrame:
        return self._views.load("forecast_errors")

    def _update(self, arrivals: DataFrame, batch_id: int) -> None:
        metadata_columns = {
            "batch_id": F.lit(batch_id).cast("bigint"),
            "hour": period_number("minute", HOUR),
        }
        with cached(
            _build_ledger_entries(arrivals).withColumns(
                {**metadata_columns, "date": utc_date("minute")}
            )
        ) as entries:
            self._ledger.append_batch(entries, batch_id)
            self._add_to_totals(
                _compute_score_deltas(self._touched_by(entries), batch_id), batch_id
            )
        grouped_totals = (
            self._views.load("totals")
            .filter(F.col("n") > 0)
            .groupBy("series", "horizon")
        )
        rmse = F.sqrt(F.sum("squares") / F.sum("n"))
        self._views.publish(
            "forecast_errors",
            grouped_totals.agg(F.sum("n").alias("n_scored"), rmse.alias("rmse")),
        )
        if (batch_id + 1) % COMPACT_EVERY == 0:
            self._ledger.compact()

    def _touched_by(self, entries: DataFrame) -> DataFrame:
        """Read the ledger rows for the series and minutes in ``entries``. Literal filters prune partitions and files."""
        date_by_hour = dict(entries.select("hour", "date").distinct().collect())
        pruned_ledger = self._ledger.read(list(set(date_by_hour.values()))).filter(
            F.col("hour").isin(list(date_by_hour))
        )
        return pruned_ledger.join(
            entries.select("series", "minute").distinct(),
            ["series", "minute"],
            "left_semi",
        )

    def _add_to_totals(self, deltas: DataFrame, batch_id: int) -> None:
        """Add ``deltas`` to the totals. Each total stores its last batch ID, so a retried batch is not double-counted."""
        partial_sums = deltas.withColumn("batch_id", F.lit(None).cast("bigint"))
        if self._views.is_published("totals"):
            partial_sums = partial_sums.unionByName(self._views.load("totals"))

        def sum_idempotent(name: str) -> Column:
            return F.coalesce(
                F.max(F.when(F.col("batch_id") == batch_id, F.col(name))), F.sum(name)
            ).alias(name)

        totals = partial_sums.groupBy("series", "horizon", "magnitude").agg(
            sum_idempotent("n"), sum_idempotent("squares")
        )
        self._views.publish(
            "totals", totals.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        )


def _build_ledger_entries(arrivals: DataFrame) -> DataFrame:
    """Build a micro-batch's actuals and forecasts, plus retractions of earlier forecasts that it may supersede.

    A series' first cycle may have started in an earlier micro-batch. The prior window identifies the target minutes of
    those earlier forecasts, and an entry with a null prediction at each of those minutes retracts them.
    """
    is_prior = is_from_prior_window("arrived_at")
    ticks_by_minute = arrivals.filter(~is_prior).groupBy(
        "series", period_start("ts", MINUTE).alias("minute")
    )
    actuals = ticks_by_minute.agg(F.max(F.struct("ts", "rate")).alias("truth"))
    resumed_cycles = arrivals.groupBy("series").agg(
        F.max(F.when(is_prior, F.col("ts"))).alias("as_of"),
        period_start(F.min(F.when(~is_prior, F.col("arrived_at"))), MINUTE).alias(
            "cycle_start"
        ),
    )
    retractions = resumed_cycles.dropna().withColumn(
        "horizon", F.explode(F.lit(list(HORIZONS)))
    )
    forecasts = (
        cycle_forecasts(arrivals, horizons=HORIZONS)
        .filter(~is_from_prior_window("cycle_start"))
        .drop("n")
    )
    target_minute = F.timestamp_seconds(
        (period_number("as_of", MINUTE) + F.col("horizon")) * MINUTE
    )
    entries = (
        forecasts.unionByName(retractions, allowMissingColumns=True)
        .withColumn("minute", target_minute)
        .drop("as_of")
    )
    return entries.unionByName(actuals, allowMissingColumns=True)


def _compute_score_deltas(ledger: DataFrame, batch_id: int) -> DataFrame:
    """Return ``(series, horizon, magnitude, n, squares)`` deltas that add each changed error and retract its old value."""

    def squared_error(row_filter: Column) -> Column:
        actual = F.max(F.max(F.when(row_filter, F.col("truth")))).over(
            Window.partitionBy("series", "minute")
        )
        latest_forecast = F.max(F.when(row_filter, F.struct("batch_id", "prediction")))
        return (latest_forecast["prediction"] - actual["rate"]) ** 2

    grouped = ledger.repartition("series", "minute").groupBy(
        "series", "minute", "cycle_start", "horizon"
    )
    errors = grouped.agg(
        squared_error(F.col("batch_id") < batch_id).alias("before"),
        squared_error(F.lit(True)).alias("after"),
    )
    signed_errors = F.explode(
        F.create_map(F.lit(-1), "before", F.lit(1), "after")
    ).alias("n", "square")
    deltas = (
        errors.filter(~F.col("before").eqNullSafe(F.col("after")))
        .select("series", "horizon", signed_errors)
        .dropna()
    )
    magnitude = F.floor(F.log2("square") / _MAGNITUDE_BITS).alias("magnitude")
    return deltas.select(
        "series",
        "horizon",
        magnitude,
        "n",
        (F.col("n") * F.col("square")).alias("squares"),
    )
