"""Jobs that write the lake, the logs and the tick table. Each reads its output back and returns it."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rateloom.operators.normalize import (
    lake_lines,
    parse_log_lines,
    parse_quotes,
    with_calendar_columns,
)
from rateloom.plans import normalize, publish, serve
from rateloom.queries.common import (
    CALENDAR_COLUMNS_SQL,
    LAKE_QUOTES_SQL,
    LAKE_TICKS,
    LIVE_TICKS_SQL,
    RESPONSE_TICKS,
    STORED_TICKS_SQL,
    live_ticks,
    create_scratch_lake,
    create_scratch_view_store,
    read_stored_ticks,
)
from rateloom.schemas import TICK_KEY
from rateloom.session import create_scratch_dir
from rateloom.sources import lake, tick_log
from rateloom.sources.inputs import read_parquet, read_table
from rateloom.sources.tables import DatePartitionedTable, tick_table

SCAN_RAW_JSON_SQL = (
    f"SELECT well_formed, updated, ts, len(entries) AS n_entries FROM {LAKE_QUOTES_SQL}"
)


def scan_raw_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan the lake's directory tree and return each record's ``well_formed`` flag, timestamp and entry count."""
    quotes = parse_quotes(
        lake.read_lines(spark, create_scratch_lake(spark, data_dir)), "line_text"
    )
    return quotes.select(
        "well_formed",
        "updated",
        "ts",
        F.array_size("entries").cast("bigint").alias("n_entries"),
    )


def archive_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the full body of each successful JSON response to the lake as a single line, partitioned by hour."""
    path = create_scratch_dir(spark, "lake")
    lake.append_to_lake(lake_lines(read_table(spark, data_dir, "responses")), path)
    return lake.read_lake(spark, path)


SCAN_TICKS_PARQUET_SQL = f"SELECT * FROM {STORED_TICKS_SQL}"


def scan_ticks_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the tick table with its declared schema, keeping only valid rows."""
    return read_stored_ticks(spark, data_dir)


WRITE_TICKS_PARQUET_SQL = (
    f"SELECT series, ts, {CALENDAR_COLUMNS_SQL}, rate FROM {STORED_TICKS_SQL}"
)


def write_ticks_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ticks to a table partitioned by date."""
    return _write_dated_tick_table(spark, data_dir).read()


NORMALIZE_LAKE_SQL = (
    f"SELECT series, ts, {CALENDAR_COLUMNS_SQL}, rate FROM {LAKE_TICKS}"
)


def normalize_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the tick table from the raw lake files."""
    root = create_scratch_dir(spark, "normalize")
    normalize.normalize_lake(
        spark,
        create_scratch_lake(spark, data_dir),
        f"{root}/ticks",
        f"{root}/quarantine",
    )
    return tick_table(spark, f"{root}/ticks").read()


QUARANTINE_LAKE_SQL = f"""
SELECT line_id, NULL AS series,
       CASE WHEN NOT well_formed THEN 'malformed_json' WHEN ts IS NULL THEN 'bad_timestamp' ELSE 'missing_rate'
       END AS reason, line_text
FROM {LAKE_QUOTES_SQL} WHERE ts IS NULL OR len(entries) = 0
UNION ALL
SELECT line_id, unnest([e.series FOR e IN entries IF isfinite(e.rate) IS NOT TRUE]), 'missing_rate', line_text
FROM {LAKE_QUOTES_SQL} WHERE ts IS NOT NULL"""


def quarantine_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine each invalid lake line or rate entry with its rejection reason."""
    path = f"{create_scratch_dir(spark, 'quarantine')}/rejects"
    normalize.quarantine_lines(read_table(spark, data_dir, "lake_lines"), path)
    return read_parquet(
        spark, path, "line_id bigint, series string, reason string, line_text string"
    )


def normalize_relational(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the lake as quote, rate and currency tables in third normal form, then join them back together."""
    root = create_scratch_dir(spark, "relational")
    normalize.write_relational(read_table(spark, data_dir, "lake_lines"), root)
    return normalize.read_relational(spark, root)


LOG_USD_TICKS_SQL = f"""
SELECT strftime(ts, '%Y-%m-%d %H:%M:%S') AS time_text, ts, rate FROM {RESPONSE_TICKS} WHERE series = 'USD'"""


def log_usd_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the USD rate and timestamp of each successful response to a tab-separated log."""
    log_dir = create_scratch_dir(spark, "logs")
    normalize.log_ticks(
        read_table(spark, data_dir, "responses"), log_dir, currencies=["USD"]
    )
    return parse_log_lines(tick_log.read_lines(spark, log_dir)).select(
        "time_text", "ts", "rate"
    )


TICK_LOG_TSV_SQL = f"SELECT series, ts, rate FROM {LIVE_TICKS_SQL}"


def tick_log_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the live ticks to one tab-separated log per series."""
    log_dir = create_scratch_dir(spark, "logs")
    tick_log.append_ticks(live_ticks(spark, data_dir), log_dir)
    return parse_log_lines(tick_log.read_lines(spark, log_dir)).select(*TICK_KEY)


IMPORT_TICK_LOG_SQL = r"""
SELECT series, try_strptime(line_text[:19], '%Y-%m-%d %H:%M:%S') AS ts, try_cast(line_text[21:] AS DOUBLE) AS rate
FROM tick_log
WHERE regexp_full_match(line_text, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\t[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
  AND ts IS NOT NULL AND isfinite(rate)"""


def import_tick_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the legacy tab-separated logs into a typed tick table, quarantining malformed lines."""
    root = create_scratch_dir(spark, "import")
    tick_log.append_lines(read_table(spark, data_dir, "tick_log"), f"{root}/logs")
    normalize.import_logs(spark, f"{root}/logs", f"{root}/ticks", f"{root}/quarantine")
    return tick_table(spark, f"{root}/ticks").read().select(*TICK_KEY)


ADHOC_DATE_RANGE_SQL = f"""
SELECT series, ts::DATE AS date, max(rate) AS max_rate, first(ts ORDER BY rate DESC, ts) AS high_at,
       min(rate) AS min_rate, first(ts ORDER BY rate, ts) AS low_at
FROM {STORED_TICKS_SQL} WHERE ts::DATE BETWEEN '2024-02-01' AND '2024-02-28' GROUP BY ALL"""


def adhoc_date_range(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2024, 2, 1),
    last: date = date(2024, 2, 28),
) -> DataFrame:
    """Find the time of each daily high and low in a date range using ad hoc SQL on the tick table and daily view."""
    table = _write_dated_tick_table(spark, data_dir)
    views = create_scratch_view_store(spark)
    publish.publish_daily(table.read(), views)
    return serve.find_high_low_times(table, views, first, last)


def _write_dated_tick_table(spark: SparkSession, data_dir: str) -> DatePartitionedTable:
    table = tick_table(spark, f"{create_scratch_dir(spark, 'table')}/ticks")
    table.replace(with_calendar_columns(read_stored_ticks(spark, data_dir)))
    return table
