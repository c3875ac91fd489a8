"""Our codec against Apache Avro's own Java encoder, which ships on Spark's classpath."""

import json

import pytest

from eventlake.functions.avro import decode_fields, encode_record
from eventlake.schemas import EVENT_FIELDS

SCHEMA = json.dumps(
    {"type": "record", "name": "ProductView", "fields": [{"name": n, "type": t} for n, t in EVENT_FIELDS]}
)
EVENT_DDL = "event_id string, user_id long, product_id long, category string, event_timestamp string"
ROWS = [
    ("e1", 5012, 102, "electronics", "2026-06-26T12:10:05Z"),
    ("", -(2**63), 2**63 - 1, "ü日本" * 30, " "),
    ("x" * 64, 0, -1, "\t padded ", "2026-03-14T00:00:00.123456789+05:30"),
    ("é" * 100, 4000000000007, 63, "garden", ""),
]


def java_encode(spark, row) -> bytes:
    jvm = spark._jvm
    avro = jvm.org.apache.avro
    schema = getattr(avro, "Schema$Parser")().parse(SCHEMA)
    record = getattr(avro.generic, "GenericData$Record")(schema)
    for (name, typ), value in zip(EVENT_FIELDS, row):
        record.put(name, jvm.java.lang.Long.valueOf(str(value)) if typ == "long" else value)
    out = jvm.java.io.ByteArrayOutputStream()
    encoder = avro.io.EncoderFactory.get().binaryEncoder(out, None)
    avro.generic.GenericDatumWriter(schema).write(record, encoder)
    encoder.flush()
    return bytes(out.toByteArray())


@pytest.fixture(scope="module")
def java_bodies(spark):
    try:
        return [java_encode(spark, r) for r in ROWS]
    except Exception as exc:
        pytest.skip(f"Apache Avro classes not reachable: {exc}")


def test_encoder_matches_apache_avro(spark, java_bodies):
    df = spark.createDataFrame(ROWS, EVENT_DDL)
    ours = [bytes(r[0])[5:] for r in df.select(encode_record(EVENT_FIELDS, 1)).collect()]
    assert ours == java_bodies


def test_decoder_reads_apache_avro_bytes(spark, java_bodies):
    framed = [(bytes([0, 0, 0, 0, 1]) + b,) for b in java_bodies]
    df = spark.createDataFrame(framed, "value binary")
    got = [tuple(r)[1:] for r in decode_fields(df, "value", EVENT_FIELDS).collect()]
    assert got == ROWS
