"""Input helpers and SQL fragments shared by the query modules."""

from pyspark.sql import DataFrame, SparkSession

from rateloom.operators.candidates import Candidates, load_candidates
from rateloom.operators.normalize import filter_finite_ticks
from rateloom.session import create_scratch_dir
from rateloom.sources.inputs import read_table
from rateloom.sources.lake import append_to_lake
from rateloom.sources.views import ViewStore


def read_stored_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_finite_ticks(read_table(spark, data_dir, "ticks"))


def live_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_finite_ticks(read_table(spark, data_dir, "live_ticks"))


def read_candidate_kernels(spark: SparkSession, data_dir: str) -> Candidates:
    return load_candidates(read_table(spark, data_dir, "kernel_candidates"))


def create_scratch_view_store(spark: SparkSession) -> ViewStore:
    return ViewStore(spark, create_scratch_dir(spark, "views"))


def create_scratch_lake(spark: SparkSession, data_dir: str) -> str:
    """Write ``lake_lines`` to a scratch lake of text files and return its path."""
    path = create_scratch_dir(spark, "lake")
    append_to_lake(read_table(spark, data_dir, "lake_lines"), path)
    return path


# The SQL uses naive UTC timestamps so that results do not depend on DuckDB's time zone.
STORED_TICKS_SQL = "(SELECT series, make_timestamp(epoch_us(ts)) AS ts, rate FROM ticks WHERE isfinite(rate))"
DISTINCT_TICKS_SQL = f"(SELECT DISTINCT * FROM {STORED_TICKS_SQL})"
LIVE_TICKS_SQL = """(
    SELECT series, make_timestamp(epoch_us(ts)) AS ts, rate, make_timestamp(epoch_us(arrived_at)) AS arrived_at
    FROM live_ticks WHERE isfinite(rate))"""
DISTINCT_LIVE_TICKS_SQL = f"(SELECT DISTINCT series, ts, rate FROM {LIVE_TICKS_SQL})"

RATE_AGGS_SQL = "avg(rate) AS mean_rate, max(rate) AS max_rate, min(rate) AS min_rate"
CALENDAR_COLUMNS_SQL = (
    "ts::DATE AS date, month(ts) AS month, day(ts) AS day, hour(ts) AS hour"
)
AGE_SQL = "(row_number() OVER (PARTITION BY series ORDER BY ts DESC, rate DESC) - 1)"
ROLLING_STATS_SQL = """avg(rate) OVER frame AS rolling_mean,
    stddev_samp(rate) OVER frame * (min(rate) OVER frame < max(rate) OVER frame)::INT AS rolling_std"""


def build_features_sql(ticks_sql: str, partition_by: str = "series") -> str:
    """Build a subquery with each tick's rolling statistics and label. ``place`` breaks ties between duplicates."""
    return f"""(
    SELECT *, {ROLLING_STATS_SQL}, lead(rate) OVER frame AS target
    FROM (SELECT *, row_number() OVER (PARTITION BY series ORDER BY ts, rate) AS place FROM {ticks_sql})
    WINDOW frame AS (PARTITION BY {partition_by} ORDER BY place ROWS 30 PRECEDING))"""


def build_quotes_sql(table: str, json_expr: str) -> str:
    """Build a subquery that parses quote JSON into ``well_formed``, ``updated``, ``ts`` and ``entries`` columns."""
    return rf"""(
    SELECT * EXCLUDE (doc, members),
           coalesce(json_type(doc) = 'OBJECT'
               AND coalesce(json_type(doc, '$.time'), 'NULL') IN ('OBJECT', 'NULL')
               AND coalesce(json_type(doc, '$.bpi'), 'NULL') IN ('OBJECT', 'NULL')
               AND len([m FOR m IN members IF json_type(m) NOT IN ('OBJECT', 'NULL')
                        OR json_type(m, '$.rate_float') NOT IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'NULL')]) = 0,
               false) AS well_formed,
           CASE WHEN well_formed THEN json_extract_string(doc, '$.time.updated') END AS updated,
           CASE WHEN regexp_full_match(updated, '[A-Za-z]{{3}} \d\d?, \d{{4}} \d\d?:\d\d?:\d\d? (UTC|GMT|PST)')
                THEN try_strptime(updated[:-5], '%b %d, %Y %H:%M:%S') + to_hours(8 * suffix(updated, 'PST')::INT)
           END AS ts,
           CASE WHEN well_formed THEN [
               {{'series': pair[1], 'rate': try_cast(json_extract_string(pair[2], '$.rate_float') AS DOUBLE)}}
               FOR pair IN list_zip(coalesce(json_keys(doc, '$.bpi'), []), members)]
           END AS entries
    FROM (SELECT *, try_cast({json_expr} AS JSON) AS doc, json_extract(doc, '$.bpi.*') AS members FROM {table}))"""


def ticks_of(quotes: str) -> str:
    """Build a subquery that explodes quotes into one row per valid tick."""
    return f"""(
    FROM (SELECT *, unnest(entries, recursive := true) FROM {quotes}) WHERE ts IS NOT NULL AND isfinite(rate))"""


LAKE_QUOTES_SQL = build_quotes_sql("lake_lines", "line_text")
RECORD_QUOTES_SQL = build_quotes_sql("stream_records", "try(decode(payload))")
RESPONSE_QUOTES_SQL = build_quotes_sql(
    "responses", "CASE WHEN status = 200 THEN body END"
)
LAKE_TICKS, RECORD_TICKS, RESPONSE_TICKS = map(
    ticks_of, (LAKE_QUOTES_SQL, RECORD_QUOTES_SQL, RESPONSE_QUOTES_SQL)
)
TICK_COUNT_SQL = (
    "CASE WHEN ts IS NULL THEN 0 ELSE len([e FOR e IN entries IF isfinite(e.rate)]) END"
)
