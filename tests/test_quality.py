import datetime as dt

from eventlake.operators import ingest, quality
from eventlake.schemas import LANDED_SCHEMA

T0 = dt.datetime(2026, 3, 14, 0, 0, 0)


def landed(spark, rows):
    full = [("product-views", 0, i, T0, *r) for i, r in enumerate(rows)]
    return ingest.with_event_time(spark.createDataFrame(full, LANDED_SCHEMA))


# Handmade rows, each breaking the rules named beside it (made up for the test).
ROWS = [
    ("e1", 1, 2, "garden", "2026-03-14T00:00:00Z"),  # passes
    ("e2", 0, 0, " Garden ", "2026-03-14T00:00:00Z"),  # passes: 0 ids and padded text are valid
    (None, 1, 2, "garden", "junk"),  # null_field, bad_time
    ("e4", 1, 2, "garden", "2026-02-30T00:00:00Z"),  # bad_time
    (" \t\r\n", 1, 2, "garden", "2026-03-14T00:00:00Z"),  # blank_id
    ("e6", 1, 2, "\t", "2026-03-14T00:00:00Z"),  # blank_category
    ("e7", -1, 2, "", "2026-03-14T00:00:00Z"),  # blank_category, negative_id
    ("e8", 5, -9, "toys", "2026-03-14T00:00:00Z"),  # negative_id
    ("e9", 5, None, "toys", "2026-03-14T00:00:00Z"),  # null_field
]


def test_first_rule_and_clean_split(spark):
    bronze = landed(spark, ROWS)
    reasons = {r["offset"]: r["reason"] for r in quality.rejects(bronze).collect()}
    assert reasons == {2: "null_field", 3: "bad_time", 4: "blank_id", 5: "blank_category", 6: "blank_category", 7: "negative_id", 8: "null_field"}
    kept = sorted(r["event_id"] for r in quality.clean_events(bronze).collect())
    assert kept == ["e1", "e2"]


def test_profile_counts_each_rule_on_its_own(spark):
    bronze = landed(spark, ROWS + [ROWS[2]])
    bronze = bronze.unionByName(bronze.where("offset = 7"))
    got = {r["rule"]: (r["rows"], r["positions"]) for r in quality.quality_profile(bronze).collect()}
    assert got == {
        "null_field": (3, 3),
        "bad_time": (3, 3),
        "blank_id": (1, 1),
        "blank_category": (2, 2),
        "negative_id": (3, 2),
    }


def test_silver_keeps_everything_with_a_product(spark):
    bronze = landed(spark, ROWS)
    assert quality.silver(bronze).count() == len(ROWS) - 1


def test_contract_check_flags_missing_and_wrong_types(spark):
    df = spark.createDataFrame([("a", "1", None)], "event_id string, user_id string, Category string")
    got = {r["field"]: (r["actual_type"], r["status"], r["null_rows"]) for r in quality.contract_check(df).collect()}
    assert got["event_id"] == ("string", "ok", 0)
    assert got["user_id"] == ("string", "wrong_type", 0)
    assert got["category"] == (None, "missing", None)
    assert got["product_id"] == (None, "missing", None)
