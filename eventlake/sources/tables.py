"""Lake tables on a file system: one folder or file per table under a root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from eventlake.session import run_dir


def table_path(root: str, name: str, suffix: str = ".parquet") -> str:
    return f"{root.rstrip('/')}/{name}{suffix}"


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Batch read of the committed rows of table ``name`` under ``root``."""
    suffix = ".parquet" if fmt == "parquet" else ""
    return spark.read.format(fmt).load(table_path(root, name, suffix))


def read_path(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Batch read of a table folder. A folder written by a streaming sink shows committed files only."""
    return spark.read.format(fmt).load(path)


def stream_table(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet", **options) -> DataFrame:
    """An append-only table read as a stream: rows already there, then each new commit.

    File formats need the schema up front; ``maxFilesPerTrigger`` and the
    like pass through ``options``.
    """
    reader = spark.readStream.format(fmt).schema(schema)
    for key, val in options.items():
        reader = reader.option(key, str(val))
    return reader.load(path)


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a new table under the shared run folder and return the table's rows."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
