"""Check that batch jobs, streams and delivery services can share a directory tree, and that compaction keeps every row exactly once."""

from collections import Counter
from pathlib import Path

import pytest

from rateloom import files
from rateloom.plans import refresh
from rateloom.queries.common import LAKE_TICKS, RECORD_TICKS
from rateloom.schemas import RESPONSES_SCHEMA, TICK_KEY, TICKS_SCHEMA
from rateloom.sources import lake
from rateloom.sources.folders import StreamingSinkDirectoryError, compact_small_files
from rateloom.sources.inputs import read_table, stream_parquet, stream_table
from rateloom.sources.tables import BatchLog, tick_table
from rateloom.streaming import quotes
from rateloom.streaming.runner import Run
from tests.helpers import (
    assert_rows,
    assert_same_rows,
    delete_last_commit,
    make_ticks,
    run_sql,
    utc,
)

NOON = utc("2024-03-01 12:00:00")

# Synthetic lines, including duplicate, empty and malformed ones.
DELIVERED_LINES = ["1", "1", "", '{"cut": ', "é\r"]


@pytest.fixture
def root(spark, tmp_path) -> str:
    """Create a lake with two files in a non-Hive-style partition and one from a batch job, at a path that needs URI escaping."""
    path = tmp_path / "raw lake+%"
    (path / "2024/03/01/11").mkdir(parents=True)
    for name in ("first delivery", "second+%20"):
        (path / "2024/03/01/11" / name).write_bytes(
            "".join(f"{line}\n" for line in DELIVERED_LINES).encode()
        )
    lake.append_to_lake(
        spark.createDataFrame(
            [(NOON, '"batch"')], "landed_at timestamp, line_text string"
        ),
        str(path),
    )
    return str(path)


def ingest(spark, root: str, tmp_path, *bodies: str) -> Run:
    responses = spark.createDataFrame(
        [(1, "feed", "primary", NOON, 200, body) for body in bodies], RESPONSES_SCHEMA
    )
    responses.write.mode("append").parquet(f"{tmp_path}/inbox")
    runner = Run(f"{tmp_path}/checkpoints")
    stream = stream_parquet(spark, f"{tmp_path}/inbox", RESPONSES_SCHEMA)
    quotes.ingest(stream, root, f"{tmp_path}/channel", f"{tmp_path}/not_json", runner)
    return runner


def assert_lake_contents(spark, root: str, *ingested_lines: str):
    lines = lake.read_lake(spark, root).selectExpr(
        "unix_seconds(landed_hour) div 3600 % 24", "line_text"
    )
    expected = [(11, line) for line in DELIVERED_LINES * 2] + [
        (12, line) for line in ('"batch"', *ingested_lines)
    ]
    assert Counter(map(tuple, lines.collect())) == Counter(expected)


def inject_move_failure(patch, fail_on_call: int):
    original_move, calls = files.move, []

    def failing_move(*args):
        calls.append(args)
        if len(calls) == fail_on_call:
            raise OSError("power cut")
        original_move(*args)

    patch.setattr(files, "move", failing_move)


def test_ingest_is_exactly_once_and_keeps_other_writers_lines_visible(
    spark, root, tmp_path, monkeypatch
):
    delete_last_commit(ingest(spark, root, tmp_path, "[1]", "[1]"))
    with monkeypatch.context() as patch, pytest.raises(Exception, match="power cut"):
        inject_move_failure(patch, 2)
        ingest(spark, root, tmp_path, "[2]")
    ingest(spark, root, tmp_path, "[3]")
    assert_lake_contents(spark, root, "[1]", "[1]", "[2]", "[3]")
    assert_rows(
        lake.read_lines(spark, f"{tmp_path}/channel"),
        [("[1]",), ("[1]",), ("[2]",), ("[3]",)],
    )


def test_compaction_reports_each_directory_and_batch_replay_stays_idempotent(
    spark, root, tmp_path
):
    delete_last_commit(ingest(spark, root, tmp_path, "[1]"))
    expected_report = [
        ("/2024/03/01/11/", 2, 10, 1, 10),
        ("/year=2024/month=03/day=01/hour=12/", 2, 2, 1, 2),
    ]
    assert_rows(compact_small_files(spark, root), expected_report)
    assert len(list(Path(root).glob("_merges/*/replaced/2024/03/01/11/[!.]*"))) == 2
    ingest(spark, root, tmp_path, "[2]")
    assert_lake_contents(spark, root, "[1]", "[2]")


@pytest.mark.parametrize("failing_move", [2, 3])
def test_compaction_failure_during_swap_does_not_lose_or_duplicate_rows(
    spark, root, monkeypatch, failing_move
):
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        inject_move_failure(patch, failing_move)
        compact_small_files(spark, root)
    assert_lake_contents(spark, root)


def test_lake_with_file_sink_metadata_raises_instead_of_partial_read(spark, root):
    (Path(root) / "_spark_metadata").mkdir()
    with pytest.raises(StreamingSinkDirectoryError):
        lake.read_lines(spark, root)


def test_batch_log_can_be_compacted(spark, tmp_path):
    log = BatchLog(spark, f"{tmp_path}/log", TICKS_SCHEMA)
    for second in range(3):
        make_ticks(spark, [("A", second, second)]).coalesce(1).write.mode(
            "append"
        ).parquet(f"{tmp_path}/inbox")
    stream = stream_parquet(spark, f"{tmp_path}/inbox", TICKS_SCHEMA, files_per_cycle=1)
    Run(f"{tmp_path}/checkpoints").execute(
        spark, log=stream.writeStream.foreachBatch(log.write)
    )
    assert_rows(compact_small_files(spark, log.path, "parquet"), [("/", 3, 3, 1, 3)])
    assert_rows(log.read().select("rate", "batch_id"), [(0.0, 0), (1.0, 1), (2.0, 2)])


def test_backfill_of_streamed_table_is_visible_and_idempotent(
    spark, awkward_dir, tmp_path
):
    table = tick_table(spark, f"{tmp_path}/ticks")
    row_counts = []
    quotes.normalize_stream(
        stream_table(spark, awkward_dir, "stream_records"),
        table.path,
        Run(f"{tmp_path}/run"),
    )
    for _ in range(2):
        row_counts.append(table.read().count())
        refresh.backfill(
            read_table(spark, awkward_dir, "lake_lines"),
            table.path,
            f"{tmp_path}/quarantine",
        )
    assert row_counts[0] < row_counts[1] == table.read().count()
    union_sql = f"SELECT series, ts, rate FROM {LAKE_TICKS} UNION SELECT series, ts, rate FROM {RECORD_TICKS}"
    assert_same_rows(
        table.read().select(*TICK_KEY).distinct(), run_sql(awkward_dir, union_sql)
    )
