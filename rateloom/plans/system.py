"""End-to-end pipeline: ingestion, then the batch path from the lake and the streaming path from the channel."""

from pyspark.sql import DataFrame

from rateloom.operators.normalize import parse_records, extract_ticks
from rateloom.plans.normalize import normalize_lake
from rateloom.plans.publish import publish_daily
from rateloom.plans.serve import overview
from rateloom.sources.tables import tick_table
from rateloom.sources.views import ViewStore
from rateloom.streaming.forecasts import publish_live
from rateloom.streaming.quotes import ingest, read_channel
from rateloom.streaming.runner import Run


def run_pipeline(responses: DataFrame, root: str) -> DataFrame:
    """Process all available responses, write all output under ``root``, and return the overview page.

    Rerunning with the same ``root`` ingests only new responses. Both paths read the same lines, so the invalid quotes
    that the batch path writes to ``quarantine`` are the same ones that the streaming path skips.
    """
    spark = responses.sparkSession
    runner = Run(f"{root}/checkpoints")
    views = ViewStore(spark, f"{root}/views")
    ingest(responses, f"{root}/lake", f"{root}/channel", f"{root}/not_json", runner)
    publish_live(
        extract_ticks(parse_records(read_channel(spark, f"{root}/channel"))),
        views,
        runner,
    )
    normalize_lake(spark, f"{root}/lake", f"{root}/ticks", f"{root}/quarantine")
    publish_daily(tick_table(spark, f"{root}/ticks").read(), views)
    return overview(views)
