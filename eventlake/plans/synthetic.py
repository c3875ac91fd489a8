"""Synthetic load-test events sized like the landed bronze table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.session import configure, run_dir
from eventlake.sources import synthetic
from eventlake.sources.tables import read_path, read_table

SEED = 42


def synthetic_events(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """As many synthetic product views as landed bronze holds, with the lake's category weights."""
    configure(spark)
    n = read_table(spark, root, "landed_views").count()
    weights = synthetic.weight_ranges(read_table(spark, root, "category_weights"))
    return synthetic.synthetic_events(spark, n, seed, weights)


class RowsDiffer(RuntimeError):
    """The stream's rows aren't those of the batch table."""


def synthetic_event_stream(spark: SparkSession, root: str, seed: int = SEED, rows_per_second: int = 50_000) -> DataFrame:
    """The rows of ``synthetic_events``, numbered and generated as a stream at a given rate.

    The stream runs until the last row has arrived in its table. The job fails if the table then differs from the
    batch table in any row.
    """
    configure(spark)
    n = read_table(spark, root, "landed_views").count()
    weights = synthetic.weight_ranges(read_table(spark, root, "category_weights"))
    base = run_dir(spark, "synthetic-stream")
    stream = synthetic.synthetic_event_stream(spark, None, seed, weights, rows_per_second=rows_per_second, numbered="row_number")
    query = (
        stream.where(F.col("row_number") < n).writeStream.format("parquet")
        .option("checkpointLocation", f"{base}/_checkpoints/views").start(f"{base}/views")
    )
    generated = 0
    try:
        while generated < n and not query.awaitTermination(0.2):  # raises the stream's error if it fails
            done = query.lastProgress  # its end offset counts seconds
            generated = int(done["sources"][0]["endOffset"]) * rows_per_second if done else 0
    finally:
        query.stop()
    views = read_path(spark, f"{base}/views")
    batch = synthetic.derive_events(spark.range(n).withColumnRenamed("id", "row_number"), "row_number", seed, weights, keep=("row_number",))
    if not (views.exceptAll(batch).isEmpty() and batch.exceptAll(views).isEmpty()):
        raise RowsDiffer("the stream's rows differ from the batch table")
    return views
