"""Gap-based sessionization of each feed's successful polls. The state is one open session per feed."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from rateloom.functions.clock import MICROS_PER_SECOND
from rateloom.operators.normalize import filter_successful_responses
from rateloom.sources.tables import BatchLog
from rateloom.sources.views import ViewStore
from rateloom.streaming.runner import QueryReport, Run, update_sink

SESSION_GAP_SECONDS = 300

_INTERVAL_SCHEMA = "first bigint, last bigint, n_polls bigint"
_INTERVAL_COLUMNS = ["first", "last", "n_polls"]
_SESSION_COLUMNS = ("feed", "session_start", "session_end", "n_polls")


class FeedSessions:
    """Append closed sessions to a log and upsert each feed's open session into the ``open_sessions`` view.

    Micro-batches must arrive in ``fetched_at`` order. Polls that predate a feed's open session can no longer be
    assigned to a session, and are returned by ``late`` instead.
    """

    def __init__(
        self, spark: SparkSession, root: str, gap_seconds: int = SESSION_GAP_SECONDS
    ):
        schema = "feed string, session_start timestamp, session_end timestamp, n_polls bigint, status string"
        self._log = BatchLog(spark, f"{root}/finished", schema)
        self._views = ViewStore(spark, root)
        self._silence = gap_seconds * MICROS_PER_SECOND

    def run(self, responses: DataFrame, runner: Run) -> QueryReport:
        writer = update_sink(_session_updates(responses, self._silence), self._publish)
        return runner.execute(responses.sparkSession, sessions=writer)["sessions"]

    def read(self) -> DataFrame:
        """Return all closed and open sessions."""
        closed_sessions = (
            self._log.read()
            .where(F.col("status") == "closed")
            .select(*_SESSION_COLUMNS)
        )
        return closed_sessions.unionByName(
            self._views.load("open_sessions").select(*_SESSION_COLUMNS)
        )

    def late(self) -> DataFrame:
        return (
            self._log.read().where(F.col("status") == "late").select(*_SESSION_COLUMNS)
        )

    def _publish(self, updates: DataFrame, batch_id: int) -> None:
        is_open = F.col("status") == "open"
        self._log.write(updates.where(~is_open), batch_id)
        self._views.upsert("open_sessions", updates.where(is_open), ["feed"])


def _session_updates(responses: DataFrame, gap_micros: int) -> DataFrame:
    """Sessionize polls, pre-aggregating them into intervals map-side so that a hot feed shuffles only a few rows."""

    def aggregate_intervals(pdfs: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in pdfs:
            polls = pdf.sort_values(["feed", "time"])
            interval_id = (
                polls["feed"].ne(polls["feed"].shift())
                | polls["time"].diff().gt(gap_micros)
            ).cumsum()
            yield polls.groupby(interval_id).agg(
                feed=("feed", "first"),
                first=("time", "min"),
                last=("time", "max"),
                n_polls=("time", "size"),
            )

    def update_sessions(
        key: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        sessions = np.array(
            [state.get] if state.exists else [], dtype=np.int64
        ).reshape(-1, 3)
        for pdf in pdfs:
            sessions = _merge_intervals(
                np.vstack([sessions, pdf[_INTERVAL_COLUMNS].to_numpy()]), gap_micros
            )
        is_late = sessions[:, 1] < (state.get[0] if state.exists else sessions[0, 0])
        status = [*np.where(is_late, "late", "closed")[:-1].tolist(), "open"]
        state.update(tuple(sessions[-1].tolist()))
        yield pd.DataFrame(
            {
                "feed": key[0],
                **dict(zip(_INTERVAL_COLUMNS, sessions.T)),
                "status": status,
            }
        )

    polls = filter_successful_responses(responses).select(
        "feed", F.unix_micros("fetched_at").alias("time")
    )
    grouped = polls.mapInPandas(
        aggregate_intervals, f"feed string, {_INTERVAL_SCHEMA}"
    ).groupBy("feed")
    schema = f"feed string, {_INTERVAL_SCHEMA}, status string"
    updates = grouped.applyInPandasWithState(
        update_sessions, schema, _INTERVAL_SCHEMA, "update", GroupStateTimeout.NoTimeout
    )
    timestamp_columns = {
        "session_start": F.timestamp_micros("first"),
        "session_end": F.timestamp_micros("last"),
    }
    return updates.withColumns(timestamp_columns).select(*_SESSION_COLUMNS, "status")


def _merge_intervals(intervals: np.ndarray, gap_micros: int) -> np.ndarray:
    """Merge (first, last, count) intervals that overlap or are at most ``gap_micros`` apart."""
    first, last, count = intervals[np.argsort(intervals[:, 0])].T
    offsets = np.flatnonzero(
        np.append(True, first[1:] - np.maximum.accumulate(last)[:-1] > gap_micros)
    )
    return np.column_stack(
        [
            first[offsets],
            np.maximum.reduceat(last, offsets),
            np.add.reduceat(count, offsets),
        ]
    )
