"""What a running gold stream reports about each delivery: rows read, dropped as late, published and left open.

Gold reduces rows to counts before it drops late ones, so it can't tell how many rows were late. A second stream with
the same watermark follows the same silver rows singly and drops the same ones; it keeps only those of open windows.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlake.operators import metrics
from eventlake.streaming import jobs


def start_late_monitor(
    spark: SparkSession, silver: DataFrame, checkpoint: str, interval: str | None = jobs.CATEGORY_GOLD_TRIGGER,
    size: str = metrics.WINDOW, delay: str = metrics.DELAY,
) -> StreamingQuery:
    """A stream whose progress counts each silver row that gold drops as late, repeats included. It writes nothing."""
    read = silver.observe("read", F.count(F.lit(1)).alias("rows"), F.count_if(F.col("event_time").isNull()).alias("untimed"), F.max(F.unix_micros("event_time")).alias("latest"))
    timed = metrics.watermarked(read, "event_time", delay).where("event_time IS NOT NULL")
    rows = timed.select(F.window("event_time", size).alias("window"), "topic", "partition", "offset").dropDuplicates()
    with jobs.query_settings(spark, jobs.gold_settings(jobs.GOLD_STATE_PARTITIONS)):
        writer = rows.writeStream.format("noop").outputMode("append").option("checkpointLocation", checkpoint)
        return jobs.with_trigger(writer, interval, available_now=False).start()


@dataclass
class DeliveryHealth:
    rows_read: int
    untimed_rows: int
    late_rows: int
    #: Microseconds since 1970; None while no event time has been seen.
    watermark: int | None
    published_rows: int
    open_rows: int


@dataclass
class HealthLog:
    """Reads the progress of a category gold stream and its late monitor, each micro-batch once.

    After a restart, give the ``watermark`` that was logged last.
    """

    gold: StreamingQuery
    monitor: StreamingQuery
    watermark: int | None = None
    delay_seconds: int = 60
    _seen: dict[str, int] = field(default_factory=dict)

    def _new(self, stream: StreamingQuery) -> list[dict]:
        last = self._seen.get(stream.id, -1)
        batches = {p["batchId"]: p for p in stream.recentProgress if p["batchId"] > last and p["stateOperators"]}
        self._seen[stream.id] = max(batches, default=last)
        return list(batches.values())

    def next(self) -> DeliveryHealth:
        """Sums over all micro-batches since the last call. Call it once the streams have processed a delivery."""
        gold, monitor = self._new(self.gold), self._new(self.monitor)
        read = [p["observedMetrics"]["read"] for p in monitor if "read" in p["observedMetrics"] and p["numInputRows"]]
        marks = [r["latest"] - self.delay_seconds * 1_000_000 for r in read if r["latest"] is not None]
        self.watermark = max([*marks, *([] if self.watermark is None else [self.watermark])], default=None)
        return DeliveryHealth(
            rows_read=sum(r["rows"] for r in read),
            untimed_rows=sum(r["untimed"] for r in read),
            late_rows=sum(s["numRowsDroppedByWatermark"] for p in monitor for s in p["stateOperators"]),
            watermark=self.watermark,
            published_rows=sum(s["numRowsRemoved"] for p in gold for s in p["stateOperators"]),
            open_rows=gold[-1]["stateOperators"][0]["numRowsTotal"] if gold else 0,
        )
