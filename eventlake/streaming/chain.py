"""The whole pipeline as one job: four streams from the topic to gold, and the loads that publish gold.

The streams run side by side, each with a checkpoint of its own. A stream reads what the one before has committed, so
they can be stopped and started in any order without losing or repeating rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from eventlake.operators.serving import CATEGORY_KEYS, MINUTE_KEYS, serving_rows
from eventlake.plans.loads import KeyViolation, LoadReport, incremental_load
from eventlake.schemas import SERVING_CATEGORY_SCHEMA, SERVING_MINUTE_SCHEMA
from eventlake.sources.serving import FolderStore, JdbcStore
from eventlake.sources.tables import read_path
from eventlake.streaming import jobs

BRONZE, SILVER, GOLD_MINUTE, GOLD_CATEGORY = "bronze", "silver", "gold_events_per_minute", "gold_category_metrics"

#: The tables the streams write, in the order of ``Chain.streams``.
TABLES = (BRONZE, SILVER, GOLD_MINUTE, GOLD_CATEGORY)


def spec(base: str, table: str) -> jobs.StreamSpec:
    """Where a stream of the chain writes: its table and its checkpoint under ``base``."""
    return jobs.StreamSpec(f"{base}/{table}", f"{base}/_checkpoints/{table}")


@dataclass
class Chain:
    """The running streams, in the order in which rows pass them."""

    streams: list[StreamingQuery]

    def process_all(self) -> None:
        """Wait until everything that has arrived so far has passed all streams; a failed stream raises its error."""
        for stream in self.streams:
            stream.processAllAvailable()

    def stop(self) -> None:
        for stream in self.streams:
            stream.stop()


def start_chain(spark: SparkSession, records: DataFrame, base: str, interval: str | None = None) -> Chain:
    """Start all streams over the topic's ``records``, with tables and checkpoints under ``base``.

    Without an ``interval``, each stream has its own usual trigger.
    """
    pace = {"interval": interval} if interval else {}
    silver = f"{base}/{SILVER}"
    return Chain([
        jobs.start_bronze(records, spec(base, BRONZE), **pace),
        jobs.start_silver(jobs.bronze_stream(spark, f"{base}/{BRONZE}"), spec(base, SILVER), **pace),
        jobs.start_gold(spark, jobs.bronze_stream(spark, silver), spec(base, GOLD_MINUTE), **pace),
        jobs.start_gold(spark, jobs.bronze_stream(spark, silver), spec(base, GOLD_CATEGORY), keys=("category",), **pace),
    ])


def serve_gold(spark: SparkSession, base: str, store: FolderStore | JdbcStore) -> dict[str, LoadReport | KeyViolation]:
    """Load new gold rows of both tables into the serving tables, which are created if absent.

    One table's broken keys don't keep the other from loading; its error takes the place of its report.
    """
    reports = {}
    for table, gold, schema, keys in (
        ("events_per_minute", GOLD_MINUTE, SERVING_MINUTE_SCHEMA, MINUTE_KEYS),
        ("category_metrics", GOLD_CATEGORY, SERVING_CATEGORY_SCHEMA, CATEGORY_KEYS),
    ):
        store.create(table, schema, keys)
        try:
            reports[table] = incremental_load(store, table, serving_rows(read_path(spark, f"{base}/{gold}")), keys)
        except KeyViolation as broken:
            reports[table] = broken
    return reports
