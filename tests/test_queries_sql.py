import pytest

from eventlake.plans import audience, bronze, gold, steps, topic
from tests.sql_compare import duck, same

CASES = {
    "parse_event_time": (bronze.parse_event_time, bronze.PARSE_EVENT_TIME_SQL),
    "event_contract_check": (bronze.event_contract_check, bronze.EVENT_CONTRACT_CHECK_SQL),
    "silver_clean_events": (bronze.silver_clean_events, bronze.SILVER_CLEAN_EVENTS_SQL),
    "silver_rejects": (bronze.silver_rejects, bronze.SILVER_REJECTS_SQL),
    "bronze_quality_profile": (bronze.bronze_quality_profile, bronze.BRONZE_QUALITY_PROFILE_SQL),
    "silver_refine_batch": (bronze.silver_refine_batch, bronze.SILVER_REFINE_SQL),
    "bronze_offset_check": (bronze.bronze_offset_check, bronze.BRONZE_OFFSET_CHECK_SQL),
    "duplicate_event_report": (bronze.duplicate_event_report, bronze.DUPLICATE_EVENT_REPORT_SQL),
    "partition_distribution": (bronze.partition_distribution, bronze.PARTITION_DISTRIBUTION_SQL),
    "layer_row_counts": (bronze.layer_row_counts, bronze.LAYER_ROW_COUNTS_SQL),
    "gold_total_events": (bronze.gold_total_events, bronze.GOLD_TOTAL_EVENTS_SQL),
    "category_weight_drift": (bronze.category_weight_drift, bronze.CATEGORY_WEIGHT_DRIFT_SQL),
    "event_fate_summary": (bronze.event_fate_summary, bronze.EVENT_FATE_SUMMARY_SQL),
    "events_per_minute": (bronze.events_per_minute, bronze.EVENTS_PER_MINUTE_SQL),
    "category_metrics": (bronze.category_metrics, bronze.CATEGORY_METRICS_SQL),
    "late_data_accounting": (bronze.late_data_accounting, bronze.LATE_DATA_ACCOUNTING_SQL),
    "gold_minute_backfill": (bronze.gold_minute_backfill, bronze.GOLD_MINUTE_STREAM_SQL),
    "gold_category_backfill": (bronze.gold_category_backfill, bronze.GOLD_CATEGORY_STREAM_SQL),
    "silver_quarantine": (bronze.silver_quarantine, bronze.SILVER_QUARANTINE_SQL),
    "publish_report": (topic.publish_report, topic.PUBLISH_REPORT_SQL),
    "bronze_backfill": (topic.bronze_backfill, topic.BRONZE_BACKFILL_SQL),
    "topic_replay": (topic.topic_replay, topic.TOPIC_REPLAY_SQL),
    "undecodable_records": (topic.undecodable_records, topic.UNDECODABLE_RECORDS_SQL),
    "avro_roundtrip_check": (topic.avro_roundtrip_check, topic.AVRO_ROUNDTRIP_CHECK_SQL),
    "landed_bronze": (bronze.landed_bronze, bronze.LANDED_BRONZE_SQL),
    "envelope_projection": (steps.envelope_projection, steps.ENVELOPE_PROJECTION_SQL),
    "strip_wire_header": (steps.strip_wire_header, steps.STRIP_WIRE_HEADER_SQL),
    "flatten_event": (steps.flatten_event, steps.FLATTEN_EVENT_SQL),
    "flatten_window": (steps.flatten_window, steps.FLATTEN_WINDOW_SQL),
    "filter_after_high_water": (steps.filter_after_high_water, steps.FILTER_AFTER_HIGH_WATER_SQL),
    "dashboard_time_series": (steps.dashboard_time_series, steps.DASHBOARD_TIME_SERIES_SQL),
    "wire_header_audit": (topic.wire_header_audit, topic.WIRE_HEADER_AUDIT_SQL),
    "top_record_keys": (topic.top_record_keys, topic.TOP_RECORD_KEYS_SQL),
    "earliest_category_windows": (gold.earliest_category_windows, gold.EARLIEST_CATEGORY_WINDOWS_SQL),
    "earliest_minute_windows": (gold.earliest_minute_windows, gold.EARLIEST_MINUTE_WINDOWS_SQL),
    "gold_reconciliation": (gold.gold_reconciliation, gold.GOLD_RECONCILIATION_SQL),
    "serving_key_check": (gold.serving_key_check, gold.SERVING_KEY_CHECK_SQL),
    "serving_consistency_check": (gold.serving_consistency_check, gold.SERVING_CONSISTENCY_CHECK_SQL),
    "serving_high_water_mark": (gold.serving_high_water_mark, gold.SERVING_HIGH_WATER_MARK_SQL),
    "serving_row_count": (gold.serving_row_count, gold.SERVING_ROW_COUNT_SQL),
    "dashboard_hourly_series": (gold.dashboard_hourly_series, gold.DASHBOARD_HOURLY_SERIES_SQL),
    "dashboard_daily_category_series": (gold.dashboard_daily_category_series, gold.DASHBOARD_DAILY_CATEGORY_SERIES_SQL),
    "dashboard_category_minutes_range": (gold.dashboard_category_minutes_range, gold.DASHBOARD_CATEGORY_MINUTES_RANGE_SQL),
    "dashboard_category_distribution": (gold.dashboard_category_distribution, gold.DASHBOARD_CATEGORY_DISTRIBUTION_SQL),
    "dashboard_kpis": (gold.dashboard_kpis, gold.DASHBOARD_KPIS_SQL),
    "viewer_sessions": (audience.viewer_sessions, audience.VIEWER_SESSIONS_SQL),
    "next_product_recommendations": (audience.next_product_recommendations, audience.NEXT_PRODUCT_RECOMMENDATIONS_SQL),
    "audience_reach": (audience.audience_reach, audience.AUDIENCE_REACH_SQL),
    "personal_recommendations": (audience.personal_recommendations, audience.PERSONAL_RECOMMENDATIONS_SQL),
    "trending_products": (audience.trending_products, audience.TRENDING_PRODUCTS_SQL),
    "viewer_retention": (audience.viewer_retention, audience.VIEWER_RETENTION_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, data_dir, name, scale):
    root = f"{data_dir}/{scale}"
    fn, sql = CASES[name]
    ok, detail = same(fn(spark, root), duck(root), sql)
    assert ok, detail
