"""Helpers shared by the corpus jobs."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.session import run_dir

#: A word of running text: anything between ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

#: Rows up to which a lookup table is sent to every executor (tens of bytes each).
BROADCAST_ROWS = 1_000_000


def lower_ascii(col: Column) -> Column:
    """Lower-case A-Z and leave every other character as it is."""
    return F.translate(col, string.ascii_uppercase, string.ascii_lowercase)


def word_count(text: Column) -> Column:
    """Words of ``text``; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def uniform(*cols: Column | str) -> Column:
    """A number in (0, 1) that depends on the values of ``cols`` alone, so reruns and retried tasks agree."""
    return (F.shiftrightunsigned(F.xxhash64(*cols), 12).cast("double") + 0.5) / float(1 << 52)


def small_batches(spark: SparkSession, rows: int = 2_000) -> None:
    """Send Python workers at most ``rows`` whole texts at a time, for the rest of the session; a smaller setting stays."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    now = int(spark.conf.get(name))  # 0 or less means no limit
    spark.conf.set(name, min(rows, now) if now > 0 else rows)


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the cluster's shared folder and read it back, so later steps never recompute it."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, name: str, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """A saved lookup table, marked for broadcast only if it has at most ``max_rows`` rows; larger ones are shuffled."""
    table = saved(df, name)
    return F.broadcast(table) if table.count() <= max_rows else table
