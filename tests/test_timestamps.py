import datetime as dt

from pyspark.sql import functions as F

from eventlake.functions.timestamps import parse_iso_instant

CASES = {
    "2026-06-26T12:10:05.123456+00:00": dt.datetime(2026, 6, 26, 12, 10, 5, 123456),
    "2026-06-26T12:10:05+00:00": dt.datetime(2026, 6, 26, 12, 10, 5),
    "2026-06-26T12:10:05Z": dt.datetime(2026, 6, 26, 12, 10, 5),
    "2026-06-26T12:10:05": dt.datetime(2026, 6, 26, 12, 10, 5),
    "2026-06-26T17:40:05+05:30": dt.datetime(2026, 6, 26, 12, 10, 5),
    "2026-03-14T10:00:00-02:00": dt.datetime(2026, 3, 14, 12, 0, 0),
    "2026-06-26T12:10:05.123456789Z": dt.datetime(2026, 6, 26, 12, 10, 5, 123456),
    "2026-06-26T12:10:05.9999999Z": dt.datetime(2026, 6, 26, 12, 10, 5, 999999),
    "2026-06-26T12:10:05.5": dt.datetime(2026, 6, 26, 12, 10, 5, 500000),
    "2024-02-29T00:00:00Z": dt.datetime(2024, 2, 29),
    "2026": None,
    "12:10:05": None,
    "junk": None,
    "": None,
    " ": None,
    "2026-02-30T00:00:00Z": None,
    "2026/03/14T10:00:00Z": None,
    " 2026-03-14T10:00:00Z": None,
    "2026-03-14T10:00:00Z ": None,
    "2026-03-14T10:00:00Z\n": None,
    "2026-03-14 10:00:00Z": None,
    "2026-03-14T25:00:00Z": None,
    "2026-03-14T10:00:00.Z": None,
    "2026-03-14T10:00:00+0530": None,
    "not-a-time": None,
}


def test_strict_iso_parsing(spark):
    rows = [(k,) for k in CASES] + [(None,)]
    df = spark.createDataFrame(rows, "t string")
    got = {r["t"]: r["ts"] for r in df.select("t", parse_iso_instant(F.col("t")).alias("ts")).collect()}
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    for text, want in CASES.items():
        value = got[text]
        if value is not None:
            value = value.replace(tzinfo=None)
        assert value == want, text
    assert got[None] is None


def test_result_does_not_depend_on_session_zone(spark):
    df = spark.createDataFrame([("2026-03-14T10:00:00Z",), ("2026-03-14T10:00:00",)], "t string")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = [r[0] for r in df.select(F.unix_seconds(parse_iso_instant(F.col("t")))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [1773482400, 1773482400]
