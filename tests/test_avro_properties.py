from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from eventlake.functions.avro import decode_fields, encode_record
from eventlake.schemas import EVENT_FIELDS
from tests import avro_reference as ref

EVENT_DDL = "event_id string, user_id long, product_id long, category string, event_timestamp string"
longs = st.integers(min_value=-(2**63), max_value=2**63 - 1)
texts = st.text(st.characters(blacklist_categories=("Cs",)), max_size=150)
events = st.lists(st.tuples(texts, longs, longs, texts, texts), min_size=1, max_size=300)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])
@given(rows=events)
def test_encode_then_decode_returns_every_row(spark, rows):
    df = spark.createDataFrame(rows, EVENT_DDL)
    framed = df.select(encode_record(EVENT_FIELDS, 1).alias("value"))
    encoded = [bytes(r[0]) for r in framed.collect()]
    assert encoded == [bytes([0, 0, 0, 0, 1]) + ref.encode(EVENT_FIELDS, r) for r in rows]
    back = decode_fields(framed, "value", EVENT_FIELDS).drop("value").collect()
    assert [tuple(r) for r in back] == rows
