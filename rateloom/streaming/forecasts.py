"""Live forecasting pipeline: maintain each series' window, forecast from it, and publish both every cycle."""

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from rateloom import files
from rateloom.operators import normalize
from rateloom.operators.candidates import Candidates
from rateloom.operators.forecast import fitted_forecast, forecast, forecast_by_model
from rateloom.operators.recent import latest_windows, window_rows
from rateloom.schemas import TICK_KEY, TICKS_SCHEMA
from rateloom.session import cached
from rateloom.sources.folders import append_idempotent
from rateloom.sources.inputs import stream_parquet
from rateloom.sources.tables import write_parquet
from rateloom.sources.views import ViewStore
from rateloom.streaming.quotes import filter_from_replay_start
from rateloom.streaming.runner import QueryReport, Run, update_sink
from rateloom.streaming.windows import stream_window_updates

# A function that maps windows to projections, such as ``forecast`` or ``fitted_forecast``.
Model = Callable[[DataFrame], DataFrame]


def window_publisher(
    ticks: DataFrame, views: ViewStore, model: Model | None = forecast
) -> DataStreamWriter:
    """Build a writer that upserts the ``window`` and ``projections`` views each cycle for series with new input."""
    window_updates = stream_window_updates(normalize.filter_finite_ticks(ticks))
    return update_sink(
        window_updates, lambda windows, _: _publish(windows, views, model)
    )


def publish_live(
    ticks: DataFrame, views: ViewStore, run: Run, model: Model | None = forecast
) -> QueryReport:
    """Run ``window_publisher`` on a stream of ticks."""
    return run.execute(views.spark, live=window_publisher(ticks, views, model))["live"]


def consume(
    records: DataFrame,
    start: datetime,
    views: ViewStore,
    rejects_path: str,
    run: Run,
    currencies: Sequence[str] | None = None,
    model: Model = fitted_forecast,
) -> QueryReport:
    """Consume records from one hour before ``start``, refitting each series and publishing its forecast every cycle.

    ``currencies`` filters the series. A resumed run reuses the first run's ``start``, so no backlog is skipped
    regardless of downtime. The published windows serve as the consumer's state: each cycle parses its records once
    and idempotently merges their ticks into the windows.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(normalize.parse_for_quarantine(batch)) as quotes:
            append_idempotent(
                normalize.extract_invalid_quotes(quotes, keep=batch.columns),
                rejects_path,
                batch_id,
                write_parquet,
            )
            ticks = normalize.extract_ticks(quotes, currencies=currencies)
            if views.is_published("window"):
                prior_ticks = views.load("window").join(
                    ticks.select("series").distinct(), "series", "left_semi"
                )
                ticks = ticks.unionByName(prior_ticks.select(*TICK_KEY))
            with cached(latest_windows(ticks)) as windows:
                _publish(windows, views, model)

    original_start = datetime.fromisoformat(
        run.first_value(views.spark, "start", start.isoformat())
    )
    writer = filter_from_replay_start(records, original_start).writeStream.foreachBatch(
        process_batch
    )
    return run.execute(views.spark, consumer=writer)["consumer"]


def publish_with_chosen_models(
    history: DataFrame,
    ticks: DataFrame,
    candidates: Candidates,
    views: ViewStore,
    run: Run,
) -> QueryReport:
    """Seed the windows from ``history`` and forecast each series with its kernel from the published ``models`` view.

    Series without a model default to the lowest ``model_id``. Models are reloaded every cycle, so a nightly selection
    takes effect without a restart. The initial windows are written once and loaded into state as a second stream.
    """

    def forecast_with_selected_models(windows: DataFrame) -> DataFrame:
        windows_with_model = windows.join(
            views.load("models").select("series", "model_id"), "series", "left"
        )
        return forecast_by_model(
            windows_with_model.fillna({"model_id": min(candidates)}), candidates
        )

    seed_path = f"{run.checkpoints}/starting_windows"
    if not files.exists(views.spark, f"{seed_path}/_COMPLETE"):
        write_parquet(window_rows(latest_windows(history)).select(*TICK_KEY), seed_path)
        files.write_marker(views.spark, f"{seed_path}/_COMPLETE")
    seeded_ticks = stream_parquet(views.spark, seed_path, TICKS_SCHEMA).unionByName(
        ticks.select(*TICK_KEY)
    )
    return publish_live(seeded_ticks, views, run, forecast_with_selected_models)


def _publish(windows: DataFrame, views: ViewStore, model: Model | None) -> None:
    views.upsert("window", window_rows(windows), ["series"])
    if model is not None:
        views.upsert("projections", model(windows), ["series"])
