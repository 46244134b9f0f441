"""Compare every query expressible in SQL with its DuckDB reference, on both the sample and edge-case tables."""

from functools import partial

import pytest

from cupel.bronze import queries as bronze
from cupel.bronze import sql as bronze_sql
from cupel.cdc import queries as cdc
from cupel.cdc import sql as cdc_sql
from cupel.gold import queries as gold
from cupel.gold import sql as gold_sql
from cupel.monitoring import queries as monitoring
from cupel.monitoring import sql as monitoring_sql
from cupel.plans import queries as plans
from cupel.plans import sql as plans_sql
from cupel.quality import queries as quality
from cupel.quality import sql as quality_sql
from cupel.session import run_concurrently
from cupel.silver import queries as silver
from cupel.silver import sql as silver_sql
from cupel.streaming import queries as streaming
from cupel.streaming import sql as streaming_sql
from cupel.upkeep import queries as upkeep
from cupel.upkeep import sql as upkeep_sql
from tests.support import assert_matches_sql

SQL_BY_QUERY = {
    bronze.scan_parquet: bronze_sql.EXPORTED_ROWS,
    bronze.flag_event_id: bronze_sql.EVENT_ID_FLAGS,
    bronze.flag_timestamp: bronze_sql.TIMESTAMP_FLAGS,
    bronze.flag_amount: bronze_sql.AMOUNT_FLAGS,
    bronze.row_hash: bronze_sql.ROW_HASHES,
    bronze.decode_message: bronze_sql.DECODED_MESSAGES,
    bronze.event_time: bronze_sql.EVENT_TIMES,
    bronze.stream_lineage: bronze_sql.MESSAGE_LINEAGE,
    bronze.ingest_batch: bronze_sql.LOAD_REPORT,
    bronze.ingest_batch_parquet: bronze_sql.STORED_EXPORTS,
    bronze.ingest_api_responses: bronze_sql.API_RECORDS,
    bronze.bronze_unify: bronze_sql.BATCH_STREAM_UNION,
    silver.silver_transactions: silver_sql.SILVER_TRANSACTIONS,
    silver.silver_quarantine: silver_sql.QUARANTINE_SPLIT,
    silver.silver_dedup: silver_sql.EVENT_DUPLICATE_SUMMARY,
    silver.silver_enforce_schema: silver_sql.ENFORCED_CSV_RECORDS,
    silver.silver_normalize: silver_sql.NORMALIZED_CUSTOMERS,
    silver.silver_customer_identity: silver_sql.CUSTOMER_MASTERS,
    silver.silver_repair_values: silver_sql.REPAIRED_MESSAGES,
    silver.silver_all_routes: silver_sql.ALL_ROUTES,
    quality.orphan_rows: quality_sql.ORPHAN_ORDERS,
    quality.dq_schema: quality_sql.SCHEMA_CHECKS,
    quality.dq_null_rate: quality_sql.DAILY_NULL_RATES,
    quality.dq_referential: quality_sql.ORPHAN_RATES,
    quality.dq_volume: quality_sql.DAILY_VOLUMES,
    quality.dq_freshness: quality_sql.STORE_FRESHNESS,
    quality.dq_suite: quality_sql.STANDARD_SUITES,
    quality.dq_expectations: quality_sql.DAILY_EXPECTATIONS,
    quality.dq_persist: quality_sql.SAVED_DAILY_RESULTS,
    quality.quality_run: quality_sql.SILVER_CHECKS,
    quality.dq_summary: quality_sql.DAILY_SUMMARY,
    quality.dq_gate: quality_sql.CURRENT_GATE_STATUS,
    quality.dq_trend: quality_sql.DAILY_TREND,
    quality.dq_incidents: quality_sql.INCIDENTS,
    quality.dq_drift: quality_sql.AMOUNT_DRIFT,
    quality.dq_volume_spike: quality_sql.VOLUME_SPIKES,
    gold.gold_star_schema: gold_sql.STAR_FACTS,
    gold.gold_repair_unknown: gold_sql.EARLY_ARRIVING_ORDERS,
    gold.gold_metrics: gold_sql.SEGMENT_METRICS,
    gold.gold_net_revenue: gold_sql.NET_REVENUE,
    gold.gold_rollup: gold_sql.SALES_CUBE,
    gold.gold_revenue_trend: gold_sql.REVENUE_TREND,
    gold.gold_top_products: gold_sql.TOP_PRODUCTS,
    gold.gold_category_rollup: gold_sql.CATEGORY_ROLLUP,
    gold.gold_basket_pairs: gold_sql.BASKET_PAIRS,
    gold.gold_customer_value: gold_sql.CUSTOMER_VALUE,
    gold.gold_cohort_retention: gold_sql.COHORT_RETENTION,
    plans.daily_refresh: plans_sql.GATED_SEGMENT_TOTALS,
    plans.gated_promotion: plans_sql.ORDER_PROMOTIONS,
    plans.silver_load_gate: plans_sql.GATED_LOADS,
    plans.gold_anomaly_gate: plans_sql.DRIFT_PROMOTION_STATUS,
    plans.bronze_replay: plans_sql.REPLAY_CHANGES,
    plans.adhoc_sql: plans_sql.STORE_OVERVIEW,
    cdc.cdc_apply: cdc_sql.CURRENT_CUSTOMERS,
    cdc.cdc_erase_customers: cdc_sql.ANONYMIZED_SALES,
    cdc.cdc_history: cdc_sql.CUSTOMER_VERSIONS,
    cdc.cdc_point_in_time: cdc_sql.ATTRIBUTES_AT_ORDER_TIME,
    cdc.cdc_chain_audit: cdc_sql.CHANGE_LOG_GAPS,
    monitoring.job_volume: monitoring_sql.JSON_LOAD_VOLUME,
    monitoring.load_completeness: monitoring_sql.COMPLETENESS,
    monitoring.sla_scorecard: monitoring_sql.DAILY_SCORECARD,
    monitoring.dq_alert_gauges: monitoring_sql.CHECK_GAUGES,
    monitoring.sla_breaches: monitoring_sql.BREACHES,
    monitoring.sla_attainment: monitoring_sql.WEEKLY_ATTAINMENT,
    monitoring.sla_root_cause: monitoring_sql.ROOT_CAUSES,
    monitoring.offset_gaps: monitoring_sql.OFFSET_GAPS,
    monitoring.lateness_profile: monitoring_sql.LATENESS_PROFILE,
    monitoring.dq_schema_compliance_rate: monitoring_sql.SCHEMA_COMPLIANCE,
    monitoring.schema_drift: monitoring_sql.SCHEMA_DRIFT,
    monitoring.reconcile_layers: monitoring_sql.BRONZE_RECONCILIATION,
    monitoring.reconcile_batch_stream: monitoring_sql.BATCH_STREAM_RECONCILIATION,
    monitoring.reconcile_orders: monitoring_sql.ORDER_DISCREPANCIES,
    upkeep.retention: upkeep_sql.RETENTION_PASSES,
    streaming.stream_source: streaming_sql.RECEIVED_MESSAGES,
    streaming.stream_sink: streaming_sql.STORED_MESSAGES_PER_DATE,
    streaming.stream_watermark: streaming_sql.STORED_LATE_SALES,
    streaming.ingest_stream: streaming_sql.STREAMED_BRONZE,
    streaming.stream_dead_letter: streaming_sql.DEAD_LETTERS,
    streaming.stream_late_events: streaming_sql.LATE_MESSAGES,
    streaming.stream_quality_monitor: streaming_sql.HOURLY_QUALITY,
    streaming.stream_window_tumbling: streaming_sql.HOURLY_STORE_SALES,
    streaming.stream_window_sliding: streaming_sql.MOVING_CHANNEL_SALES,
    streaming.stream_window_agg: streaming_sql.DAILY_SALES_BY_TYPE,
    streaming.stream_sessions: streaming_sql.CUSTOMER_SESSIONS,
    streaming.stream_refund_match: streaming_sql.REFUND_MATCHES,
    streaming.stream_silver_upsert: streaming_sql.STREAMED_SILVER,
    streaming.stream_gold_totals: streaming_sql.STREAMED_REGION_TOTALS,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, sample_dir, odd_dir, query):
    def compare(data_dir):
        # Use a separate session per dataset so the concurrent runs do not share temporary views.
        assert_matches_sql(
            query(spark.newSession(), data_dir), data_dir, SQL_BY_QUERY[query]
        )

    run_concurrently(spark, partial(compare, sample_dir), partial(compare, odd_dir))
