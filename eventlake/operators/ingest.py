"""Topic records -> bronze: lineage columns, header skip, Avro decode, event time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.functions.avro import decode_fields
from eventlake.functions.timestamps import parse_iso_instant
from eventlake.schemas import BRONZE_COLUMNS, EVENT_FIELDS

PERMISSIVE = "PERMISSIVE"
FAILFAST = "FAILFAST"
HEADER_BYTES = 5


def envelope(records: DataFrame) -> DataFrame:
    """Keep the log position and broker time of each record, plus its value; drop the key."""
    return records.select(
        "topic",
        "partition",
        "offset",
        F.col("timestamp").alias("kafka_timestamp"),
        "value",
    )


def decode_events(
    df: DataFrame,
    value: str = "value",
    fields: list[tuple[str, str]] = EVENT_FIELDS,
    header_bytes: int = HEADER_BYTES,
    mode: str = PERMISSIVE,
) -> DataFrame:
    """Decode the event fields from ``value``, skipping the wire header unread.

    ``PERMISSIVE`` gives NULL fields for a value that cannot be read
    completely (including a NULL tombstone) and keeps the row. ``FAILFAST``
    raises on the first such record, naming its log position, so an ingest
    stops rather than land an unreadable event.
    """
    if mode not in (PERMISSIVE, FAILFAST):
        raise ValueError(f"mode must be {PERMISSIVE} or {FAILFAST}")
    out = decode_fields(df, value, fields, start=header_bytes + 1, ok_column="__readable")
    if mode == FAILFAST:
        where = F.concat_ws(
            "/", *[F.coalesce(F.col(c).cast("string"), F.lit("?")) for c in ("topic", "partition", "offset") if c in df.columns]
        )
        fail = F.raise_error(F.concat(F.lit("unreadable event record at "), where))
        out = out.withColumns(
            {name: F.when(F.col("__readable"), F.col(name)).otherwise(fail) for name, _ in fields}
        )
    return out.drop("__readable")


def with_event_time(df: DataFrame, text: str = "event_timestamp", out: str = "event_time") -> DataFrame:
    """Add the parsed event time next to the original text, which is kept."""
    return df.withColumn(out, parse_iso_instant(F.col(text)))


def bronze_from_records(records: DataFrame, mode: str = PERMISSIVE) -> DataFrame:
    """The ten-column bronze table from raw topic records (batch or stream)."""
    decoded = decode_events(envelope(records), mode=mode)
    return with_event_time(decoded).select(*BRONZE_COLUMNS)
