import os

import pytest
from pyspark.sql import functions as F

from eventlake.functions.avro import decode_fields, decode_registered, encode_record, header_magic, header_schema_id
from eventlake.schemas import EVENT_FIELDS
from tests import avro_reference as ref

SAMPLE = ("e1", 5012, 102, "electronics", "2026-06-26T12:10:05Z")
SAMPLE_HEX = "0000000001" "046531" "A84E" "CC01" "16656C656374726F6E696373" "28323032362D30362D32365431323A31303A30355A"
EVENT_DDL = "event_id string, user_id long, product_id long, category string, event_timestamp string"


def test_encoder_matches_known_bytes(spark):
    df = spark.createDataFrame([SAMPLE], EVENT_DDL)
    assert df.select(F.hex(encode_record(EVENT_FIELDS, 1))).first()[0] == SAMPLE_HEX


def test_encoder_matches_reference_on_edge_values(spark):
    rows = [
        ("", 0, -1, " ", "\t"),
        ("x" * 64, -(2**63), 2**63 - 1, "ü日本" * 30, "2026-03-14T00:00:00Z"),
        ("é", 63, 64, "a" * 200, "b"),
    ]
    df = spark.createDataFrame(rows, EVENT_DDL)
    got = [bytes(r[0]) for r in df.select(encode_record(EVENT_FIELDS, 1)).collect()]
    want = [bytes([0, 0, 0, 0, 1]) + ref.encode(EVENT_FIELDS, r) for r in rows]
    assert got == want


def test_round_trip_keeps_every_value(spark):
    rows = [("", -(2**63), 2**63 - 1, "ü日本" * 30, " "), ("x", 0, -1, "a", "b"), ("y" * 300, 1, 2, "", "")]
    df = spark.createDataFrame(rows, EVENT_DDL)
    back = decode_fields(df.select(encode_record(EVENT_FIELDS, 1).alias("value")), "value", EVENT_FIELDS)
    assert sorted(tuple(r) for r in back.drop("value").collect()) == sorted(rows)


def test_decoder_matches_reference_on_topic_records(spark, root):
    records = spark.read.parquet(os.path.join(root, "topic_records.parquet")).select("offset", "partition", "value")
    decoded = decode_fields(records, "value", EVENT_FIELDS, ok_column="ok")
    as_bytes = [F.hex(F.col(n).cast("binary")).alias(n) if t == "string" else F.col(n) for n, t in EVENT_FIELDS]
    got = {(r[0], r[1]): tuple(r[2:]) for r in decoded.select("partition", "offset", "ok", *as_bytes).collect()}
    mismatches = []
    for r in records.collect():
        buf = bytes(r["value"]) if r["value"] is not None else None
        want = ref.decode(buf, EVENT_FIELDS)
        if want is None:
            expected = (False, None, None, None, None, None)
        else:
            expected = (True, *(v.hex().upper() if isinstance(v, bytes) else v for v in want[0]))
        if got[(r["partition"], r["offset"])] != expected:
            mismatches.append((r["partition"], r["offset"]))
    assert not mismatches
    assert any(not v[0] for v in got.values()) and any(v[0] for v in got.values())


def test_truncated_and_short_values_give_null_fields(spark):
    full = bytes([0, 0, 0, 0, 1]) + ref.encode(EVENT_FIELDS, SAMPLE)
    # Truncated, short and malformed values, made up for the test.
    cases = [(1, full[:-1]), (2, full[:3]), (3, None), (4, b""), (5, full + b"\x00\x01"), (6, bytes([0, 0, 0, 0, 1, 0xFF, 0xFF]))]
    df = spark.createDataFrame(cases, "id int, value binary")
    out = {r["id"]: r for r in decode_fields(df, "value", EVENT_FIELDS, ok_column="ok").collect()}
    for i in (1, 2, 3, 4, 6):
        assert out[i]["ok"] is False and out[i]["event_id"] is None and out[i]["user_id"] is None
    assert out[5]["ok"] is True and out[5]["category"] == "electronics"


def test_registered_decoding_is_strict(spark):
    v2 = EVENT_FIELDS + [("referrer", "string")]
    body1 = ref.encode(EVENT_FIELDS, SAMPLE)
    body2 = ref.encode(v2, (*SAMPLE, "home-feed"))
    # Deliberately corrupted body (invalid UTF-8 in the last text), made up for the test.
    bad_text = ref.encode(EVENT_FIELDS, ("e1", 1, 2, "x", "y"))[:-2] + b"\x02\xff"
    cases = [
        (1, bytes([0, 0, 0, 0, 1]) + body1),
        (2, bytes([0, 0, 0, 0, 2]) + body2),
        (3, bytes([0, 0, 0, 0, 1]) + body1 + b"\x00"),
        (4, bytes([0, 0, 0, 0, 2]) + body1),
        (5, bytes([0, 0, 0, 0, 9]) + body1),
        (6, bytes([0, 0, 0, 0, 1]) + bad_text),
    ]
    df = spark.createDataFrame(cases, "id int, value binary").withColumn("sid", header_schema_id(F.col("value")))
    out = {r["id"]: r for r in decode_registered(df, "value", "sid", {1: EVENT_FIELDS, 2: v2}).collect()}
    assert out[1]["decoded"] and out[1]["referrer"] is None and out[1]["category"] == "electronics"
    assert out[2]["decoded"] and out[2]["referrer"] == "home-feed"
    for i in (3, 4, 5, 6):
        assert out[i]["decoded"] is False and out[i]["event_id"] is None


def test_header_fields(spark):
    df = spark.createDataFrame([(bytes([7, 0, 0, 1, 0, 9]),), (b"",), (None,), (bytes([0, 0xFF, 0xFF, 0xFF, 0xFF]),)], "value binary")
    got = [tuple(r) for r in df.select(header_magic(F.col("value")), header_schema_id(F.col("value"))).collect()]
    assert got == [(7, 256), (None, None), (None, None), (0, 4294967295)]


@pytest.mark.parametrize("mode", ["FAILFAST"])
def test_failfast_raises_on_unreadable(spark, mode):
    from eventlake.operators.ingest import decode_events

    df = spark.createDataFrame([("t", 0, 1, None)], "topic string, partition int, offset long, value binary")
    with pytest.raises(Exception, match="unreadable event record at t/0/1"):
        decode_events(df, mode=mode).collect()
