"""Test the physical plan properties that determine how a job scales."""

import re

import pytest

from cupel.cdc import queries as cdc
from cupel.cdc import sql as cdc_sql
from cupel.gold import queries as gold
from cupel.gold import sql as gold_sql
from cupel.monitoring import queries as monitoring
from cupel.monitoring import sql as monitoring_sql
from cupel.operators import joins, windows
from cupel.plans import queries as plans
from cupel.quality import queries as quality
from cupel.quality import sql as quality_sql
from cupel.quality.suites import silver_transactions_suite
from cupel.silver import queries as silver
from cupel.silver import sql as silver_sql
from cupel.sources.datasets import read_table
from cupel.streaming import queries as streaming
from cupel.streaming import sql as streaming_sql
from tests.support import assert_matches_sql, physical_plan


def get_plan_operators(df):
    return re.findall(r"^\(\d+\) (\w+)", physical_plan(df), re.MULTILINE)


def test_gold_prunes_columns_and_pushes_down_filters(spark, odd_dir):
    plan = physical_plan(gold.gold_revenue_trend(spark, odd_dir))
    assert (
        "ReadSchema: struct<record_id:bigint,event_id:string,timestamp:bigint,amount:double,store_id:bigint>"
        in plan
    )
    assert re.search(r"PushedFilters: .*GreaterThan\(timestamp,0\)", plan)
    assert "md5" not in plan


def test_events_are_partially_deduplicated_before_single_shuffle(spark, odd_dir):
    operators = [
        name
        for name in get_plan_operators(silver.silver_rows(spark, odd_dir))
        if name in ("WindowGroupLimit", "Exchange")
    ]
    assert operators == ["WindowGroupLimit", "Exchange", "WindowGroupLimit"]


def test_all_five_check_types_share_one_scan(spark, odd_dir):
    suite = silver_transactions_suite(read_table(spark, odd_dir, "customer_snapshot"))
    assert (
        physical_plan(suite.run(silver.silver_rows(spark, odd_dir))).count(
            "raw_transactions.parquet"
        )
        == 1
    )
    assert get_plan_operators(quality.dq_null_rate(spark, odd_dir)).count("Scan") == 1


def test_schema_checks_read_no_rows(spark, odd_dir):
    assert "Scan parquet" not in physical_plan(quality.dq_schema(spark, odd_dir))


def test_messages_are_parsed_once_despite_downstream_filters(spark, odd_dir):
    assert (
        physical_plan(monitoring.reconcile_batch_stream(spark, odd_dir)).count(
            "from_json"
        )
        == 1
    )


def test_ad_hoc_sql_reads_stored_silver_and_gold_instead_of_deduplicating_again(
    spark, odd_dir, no_broadcasts
):
    result = plans.adhoc_sql(spark, odd_dir)
    assert (
        "Window" not in get_plan_operators(result)
        and physical_plan(result).count("raw_transactions.parquet") == 1
    )


def test_star_schema_detects_hot_keys_without_deduplicating_again(
    spark, odd_dir, no_broadcasts, monkeypatch
):
    sample_operators = []
    monkeypatch.setattr(
        joins,
        "_hot_key_hashes",
        lambda facts, _: sample_operators.extend(get_plan_operators(facts)) or [],
    )
    gold.gold_star_schema(spark, odd_dir)
    assert "Scan" in sample_operators and "Window" not in sample_operators


AT_SCALE_QUERIES = {
    cdc.cdc_history: cdc_sql.CUSTOMER_VERSIONS,
    cdc.cdc_point_in_time: cdc_sql.ATTRIBUTES_AT_ORDER_TIME,
    cdc.cdc_chain_audit: cdc_sql.CHANGE_LOG_GAPS,
    gold.gold_star_schema: gold_sql.STAR_FACTS,
    gold.gold_customer_value: gold_sql.CUSTOMER_VALUE,
    gold.gold_basket_pairs: gold_sql.BASKET_PAIRS,
    monitoring.offset_gaps: monitoring_sql.OFFSET_GAPS,
    monitoring.sla_attainment: monitoring_sql.WEEKLY_ATTAINMENT,
    monitoring.sla_root_cause: monitoring_sql.ROOT_CAUSES,
    quality.dq_incidents: quality_sql.INCIDENTS,
    silver.silver_enforce_schema: silver_sql.ENFORCED_CSV_RECORDS,
    streaming.stream_late_events: streaming_sql.LATE_MESSAGES,
}


@pytest.mark.parametrize("query", AT_SCALE_QUERIES, ids=lambda query: query.__name__)
def test_results_match_sql_with_split_windows_and_salted_joins(
    spark, odd_dir, no_broadcasts, monkeypatch, query
):
    monkeypatch.setattr(windows, "PIECE_ROWS", 3)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 5)
    monkeypatch.setattr(joins, "SAMPLE_FRACTION", 1.0)
    result = query(spark, odd_dir)
    assert_matches_sql(result, odd_dir, AT_SCALE_QUERIES[query])
    assert not {"CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"} & set(
        get_plan_operators(result)
    )
