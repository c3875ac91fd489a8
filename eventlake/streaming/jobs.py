"""The lake's streaming jobs: topic -> bronze -> silver -> gold, each its own restartable query.

Every job is a ``readStream`` -> operators -> ``writeStream`` query with its
own checkpoint, so it resumes offsets (and, for gold, the watermark and the
open windows) after a stop or a lost executor without losing or repeating
rows. File sinks commit each micro-batch atomically through their metadata
log, so readers of a table folder only ever see committed batches.

Triggers follow the live pipeline: bronze and silver every 10 seconds,
category gold every 30 seconds, per-minute gold as fast as possible. Give
``available_now=True`` for a bounded run that processes what has arrived
and stops (backfills, scheduled runs, tests).
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from eventlake.operators import ingest, metrics, quality
from eventlake.schemas import BRONZE_SCHEMA, CLEAN_COLUMNS
from eventlake.sources.tables import stream_table

BRONZE_TRIGGER = "10 seconds"
SILVER_TRIGGER = "10 seconds"
CATEGORY_GOLD_TRIGGER = "30 seconds"
MINUTE_GOLD_TRIGGER = None  # as fast as possible


@dataclass
class StreamSpec:
    """Where a stream job writes and keeps its progress."""

    path: str
    checkpoint: str
    name: str | None = None
    fmt: str = "parquet"


def with_trigger(writer: DataStreamWriter, interval: str | None, available_now: bool) -> DataStreamWriter:
    """Bounded run (available now) or the live cadence; ``None`` means as fast as possible."""
    if available_now:
        return writer.trigger(availableNow=True)
    if interval:
        return writer.trigger(processingTime=interval)
    return writer


def trigger_seconds(query: StreamingQuery) -> float:
    """Seconds between the micro-batches a running query starts; 0 if it starts them as soon as rows have arrived."""
    return query._jsq.streamingQuery().trigger().intervalMs() / 1000


def append_to_table(
    df: DataFrame, spec: StreamSpec, interval: str | None, available_now: bool, partition_by: tuple[str, ...] = ()
) -> StreamingQuery:
    """Append each micro-batch to a table under the spec's checkpoint."""
    writer = df.writeStream.format(spec.fmt).outputMode("append").option("checkpointLocation", spec.checkpoint)
    if spec.name:
        writer = writer.queryName(spec.name)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return with_trigger(writer, interval, available_now).start(spec.path)


def start_bronze(
    records: DataFrame,
    spec: StreamSpec,
    mode: str = ingest.PERMISSIVE,
    available_now: bool = False,
    interval: str | None = BRONZE_TRIGGER,
) -> StreamingQuery:
    """Topic records -> the ten-column bronze table. ``FAILFAST`` stops on the first unreadable record."""
    return append_to_table(ingest.bronze_from_records(records, mode=mode), spec, interval, available_now)


def start_silver(
    bronze: DataFrame, spec: StreamSpec, available_now: bool = False, interval: str | None = SILVER_TRIGGER
) -> StreamingQuery:
    """Bronze -> silver: rows with a product id, all ten columns unchanged."""
    return append_to_table(quality.silver(bronze), spec, interval, available_now)


# Gold state holds only the open windows (about two or three per key), however large the
# input, so a few state partitions suffice; the partial counts before the shuffle are tiny.
GOLD_STATE_PARTITIONS = 4


@contextmanager
def query_settings(spark: SparkSession, settings: dict[str, str]):
    """Apply settings to the queries started inside the block only.

    A streaming query copies the session's settings when it starts, so they
    can be restored right after ``start()``.
    """
    saved = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def gold_settings(state_partitions: int) -> dict[str, str]:
    """Settings of a gold query.

    Late rows are judged against the watermark the micro-batch starts with,
    which is the one the previous batch left, as eviction does. This needs
    the query to have a single stateful operator, which gold has. The
    number of state partitions is fixed by the checkpoint at the first start.
    """
    return {
        "spark.sql.streaming.statefulOperator.allowMultiple": "false",
        "spark.sql.shuffle.partitions": str(state_partitions),
    }


def gold_counts(silver: DataFrame, keys: tuple[str, ...] = (), size: str = metrics.WINDOW, delay: str = metrics.DELAY) -> DataFrame:
    """Watermarked window counts: in append mode each window is emitted once, when the watermark passes its end."""
    return metrics.window_counts(metrics.watermarked(silver, "event_time", delay), size=size, keys=keys)


def start_gold(
    spark: SparkSession,
    silver: DataFrame,
    spec: StreamSpec,
    keys: tuple[str, ...] = (),
    available_now: bool = False,
    interval: str | None = None,
    size: str = metrics.WINDOW,
    delay: str = metrics.DELAY,
    state_partitions: int = GOLD_STATE_PARTITIONS,
) -> StreamingQuery:
    """Silver -> gold counts per window (and keys), append mode: final rows only.

    Without an ``interval``, counts by key are updated at ``CATEGORY_GOLD_TRIGGER`` and plain ones at ``MINUTE_GOLD_TRIGGER``.
    """
    interval = interval or (CATEGORY_GOLD_TRIGGER if keys else MINUTE_GOLD_TRIGGER)
    with query_settings(spark, gold_settings(state_partitions)):
        return append_to_table(gold_counts(silver, keys, size, delay), spec, interval, available_now)


def start_clean_silver(
    bronze: DataFrame,
    clean_path: str,
    quarantine_path: str,
    checkpoint: str,
    available_now: bool = False,
    interval: str | None = SILVER_TRIGGER,
) -> StreamingQuery:
    """Strict silver and its quarantine from one stream under one checkpoint.

    Each micro-batch is judged once; kept rows go to the strict silver table
    and rejected rows, with their first broken rule, to the quarantine.
    Each table gets one folder per batch id, written once: a batch replayed
    after a failure finds its committed folder and skips it, so every batch
    lands exactly once and nothing is deleted.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        judged = quality.with_reject_reason(batch).persist()
        try:
            write_once(judged.where(F.col("reason").isNull()).select(*CLEAN_COLUMNS), f"{clean_path}/batch={batch_id}")
            write_once(judged.where(F.col("reason").isNotNull()), f"{quarantine_path}/batch={batch_id}")
        finally:
            judged.unpersist()

    writer = bronze.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return with_trigger(writer, interval, available_now).start()


#: Keeps state on local disk and uploads only what a batch changed, so memory doesn't grow with what was seen.
DISK_STATE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def first_copies(silver: DataFrame) -> DataFrame:
    """The earliest copy of each view so far, and when its first and its latest copy were read.

    Rows with one ``event_id`` are copies of one view; the earliest by broker time, then topic, partition and offset,
    stands for them. A row without an id is only a copy of one at the same position. On a stream, all rows of a
    micro-batch are read at the same time, that of the batch.
    """
    order = ["kafka_timestamp", *quality.POSITION]
    position = F.when(F.col("event_id").isNull(), F.struct(*quality.POSITION))
    row = F.struct(*order, *[c for c in silver.columns if c not in order])
    return (
        silver.withColumn("__read", F.current_timestamp())
        .groupBy(F.col("event_id").alias("__id"), position.alias("__position"))
        .agg(F.min(row).alias("__row"), F.min("__read").alias("__since"), F.max("__read").alias("__last"))
        .select(*[F.col(f"__row.{c}").alias(c) for c in silver.columns], "__since", "__last")
    )


def start_dedup(
    spark: SparkSession, silver: DataFrame, path: str, checkpoint: str, available_now: bool = False,
    interval: str | None = SILVER_TRIGGER, state_partitions: int | None = None,
) -> StreamingQuery:
    """Silver -> a table that holds every product view once, however late a copy arrives.

    The state knows every view ever seen. A view is written with the micro-batch that reads its first copy, and its
    earliest copy there is kept; so a micro-batch must hold whole deliveries. Each one is written once to a folder of
    its own, also if it is replayed after a failure. ``state_partitions`` is fixed by the checkpoint at the first
    start; give as many as the final table needs.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        write_once(batch.where(F.col("__since") == F.col("__last")).drop("__since", "__last"), f"{path}/batch={batch_id}")

    partitions = str(state_partitions or spark.conf.get("spark.sql.shuffle.partitions"))
    with query_settings(spark, {**DISK_STATE, "spark.sql.shuffle.partitions": partitions}):
        writer = first_copies(silver).writeStream.outputMode("update").foreachBatch(write_batch)
        return with_trigger(writer.option("checkpointLocation", checkpoint), interval, available_now).start()


def write_once(df: DataFrame, path: str) -> bool:
    """Write ``df`` to ``path`` unless an earlier attempt already committed it there.

    The rows are written to a hidden folder beside ``path``, which is renamed
    once it is complete. So ``path`` exists only as a whole, and what a failed
    attempt left is never read.
    """
    spark = df.sparkSession
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(target):
        return False
    parent, name = path.rstrip("/").rsplit("/", 1)
    draft = f"{parent}/_attempt-{uuid.uuid4().hex}-{name.replace('=', '-')}"
    df.write.parquet(draft)
    if not fs.rename(spark._jvm.org.apache.hadoop.fs.Path(draft), target):
        raise OSError(f"cannot move {draft} to {path}")
    return True


def await_run(query: StreamingQuery) -> StreamingQuery:
    """Wait for a bounded run to finish; re-raise the query's failure if it had one."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def bronze_stream(spark: SparkSession, path: str, **options) -> DataFrame:
    """Read the bronze table as a stream."""
    return stream_table(spark, path, BRONZE_SCHEMA, **options)
