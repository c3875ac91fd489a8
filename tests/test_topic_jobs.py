import json
import math
import os

import pytest
from pyspark.sql import functions as F

from eventlake.plans import bronze, topic
from eventlake.schemas import EVENT_FIELDS
from tests import avro_reference as ref
from tests.sql_compare import duck

V2 = EVENT_FIELDS + [("referrer", "string")]


def expected_fate(value, registered):
    """(reason, decoded fields) by the replay rule, one record at a time."""
    if value is None:
        return "null_value", None
    if len(value) < 5:
        return "short_value", None
    if value[0] != 0:
        return "bad_magic", None
    sid = int.from_bytes(value[1:5], "big")
    if sid not in registered:
        return "unknown_schema", None
    fields = EVENT_FIELDS if sid == 1 else V2
    got = ref.decode(value, fields)
    if got is None or got[1] != len(value):
        return "bad_body", None
    values = got[0]
    try:
        texts = [v.decode("utf-8") if isinstance(v, bytes) else v for v in values]
    except UnicodeDecodeError:
        return "bad_body", None
    return None, (sid, *texts, None) if sid == 1 else (sid, *texts)


def test_replay_and_quarantine_split_every_record(spark, data_dir):
    for scale in ("sf0.01", "odd"):
        root = os.path.join(data_dir, scale)
        records = spark.read.parquet(os.path.join(root, "topic_records.parquet")).collect()
        replay = {(r["partition"], r["offset"]): tuple(r[3:]) for r in topic.topic_replay(spark, root).collect()}
        quarantine = {(r["partition"], r["offset"]): (r["reason"], r["value_bytes"]) for r in topic.undecodable_records(spark, root).collect()}
        assert len(replay) + len(quarantine) == len(records)
        for r in records:
            value = bytes(r["value"]) if r["value"] is not None else None
            reason, fields = expected_fate(value, {1, 2})
            key = (r["partition"], r["offset"])
            if reason is None:
                assert replay[key] == fields, key
            else:
                assert quarantine[key] == (reason, None if value is None else len(value)), key


def test_lag_percentiles_within_rank_tolerance(spark, root):
    con = duck(root)
    exact = con.execute(
        f"""SELECT time_bucket(INTERVAL 1 HOUR, kafka_timestamp) AS h,
                   list(epoch_us(kafka_timestamp) - epoch_us(event_time) ORDER BY epoch_us(kafka_timestamp) - epoch_us(event_time))
            FROM ({bronze.bronze_view()}) b WHERE event_time IS NOT NULL GROUP BY h"""
    ).fetchall()
    lags = {h.replace(tzinfo=None): [x / 1e6 for x in xs] for h, xs in exact}
    got = bronze.ingest_lag_percentiles(spark, root).collect()
    assert len(got) == len(lags)
    for row in got:
        values = lags[row["hour_start"].replace(tzinfo=None)]
        n = len(values)
        assert row["rows"] == n
        for q, col in ((50, "p50"), (95, "p95"), (99, "p99")):
            target = math.ceil(q / 100 * n)
            ranks = [i + 1 for i, v in enumerate(values) if abs(v - row[col]) < 1e-6]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9, (row["hour_start"], col)


def test_published_records_decode_to_the_landed_events(spark, root):
    from collections import Counter

    landed = spark.read.parquet(os.path.join(root, "landed_views.parquet")).collect()
    fields = [n for n, _ in EVENT_FIELDS]
    want = Counter(tuple(r[f] for f in fields) for r in landed if all(r[f] is not None for f in fields))
    published = topic.topic_publish(spark, root).collect()
    got = Counter()
    partition_of = {}
    offsets = {}
    for r in published:
        value = bytes(r["value"])
        assert value[:5] == bytes([0, 0, 0, 0, 1])
        values, end = ref.decode(value, EVENT_FIELDS)
        assert end == len(value)
        event = tuple(v.decode("utf-8") if isinstance(v, bytes) else v for v in values)
        got[event] += 1
        assert bytes(r["key"]).decode() == str(event[1])
        assert partition_of.setdefault(bytes(r["key"]), r["partition"]) == r["partition"]
        assert 0 <= r["partition"] < 12 and r["topic"] == "product-views"
        offsets.setdefault(r["partition"], []).append(r["offset"])
    assert got == want
    for offs in offsets.values():
        assert sorted(offs) == list(range(len(offs)))
    report = topic.publish_report(spark, root).first()
    assert report["encoded"] == len(published) and report["encoded"] + report["not_encodable"] == len(landed)


def test_encoded_records_and_decoded_structs_agree(spark, root):
    from eventlake.plans import steps

    landed = {(r["partition"], r["offset"]): tuple(r[f] for f, _ in EVENT_FIELDS) for r in spark.read.parquet(os.path.join(root, "landed_views.parquet")).collect()}
    for r in steps.encode_avro_records(spark, root).collect():
        values, _ = ref.decode(bytes(r["value"]), EVENT_FIELDS)
        decoded = tuple(v.decode("utf-8") if isinstance(v, bytes) else v for v in values)
        assert decoded == landed[(r["partition"], r["offset"])]
        assert bytes(r["key"]).decode() == str(decoded[1])
    structs = {(r["partition"], r["offset"]): tuple(r["event"]) for r in steps.decode_avro_events(spark, root).collect()}
    flat = {(r["partition"], r["offset"]): tuple(r[4:]) for r in steps.flatten_event(spark, root).collect()}
    assert structs == flat


def test_records_decode_among_very_many_schemas(spark, root):
    registry = spark.read.parquet(os.path.join(root, "schema_versions.parquet"))
    first = registry.where("schema_id = 1").select("schema_id", "subject", "schema_json")
    copies = first.selectExpr("explode(sequence(10, 12010)) as schema_id", "subject", "schema_json")
    many = registry.select("schema_id", "subject", "schema_json").unionByName(copies)
    records = spark.read.parquet(os.path.join(root, "topic_records.parquet"))
    decoded = topic.decode_with_registry(records, many)
    assert decoded.where("decoded").count() == topic.decode_with_registry(records, registry).where("decoded").count()


@pytest.mark.parametrize("extra", [None, {"name": "referrer", "type": ["null", "string"]}, {"name": "user_id", "type": "string"}])
def test_replay_with_other_registries(spark, root, tmp_path, extra):
    """Only version 1 registered, or a second version that can't be decoded: its records are rejected, the others stay."""
    spark.read.parquet(os.path.join(root, "topic_records.parquet")).write.parquet(str(tmp_path / "topic_records.parquet"))
    registry = spark.read.parquet(os.path.join(root, "schema_versions.parquet"))
    kept = registry.where("schema_id = 1")
    if extra:
        schema = json.dumps({"type": "record", "name": "v2", "fields": [extra]})
        kept = kept.unionByName(registry.where("schema_id = 2").withColumn("schema_json", F.lit(schema)))
    kept.write.parquet(str(tmp_path / "schema_versions.parquet"))
    replay = topic.topic_replay(spark, str(tmp_path))
    want = topic.topic_replay(spark, root).where("schema_id = 1")
    assert replay.columns == want.columns and replay.count() == want.count() > 0
    assert replay.exceptAll(want).isEmpty()
    reasons = {r["reason"] for r in topic.undecodable_records(spark, str(tmp_path)).collect()}
    assert {"unknown_schema", "bad_body"} <= reasons
