"""Daily scorecard of the platform's SLAs."""

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lit, when

from cupel.functions.dates import utc_date
from cupel.monitoring.sla import is_breach
from cupel.monitoring.topics import MAX_NONCOMPLIANT_RATE, schema_compliance
from cupel.quality.checks import MAX_NULL_RATE, MAX_ORPHAN_RATE

REQUIRED_FIELDS = ("event_id", "timestamp")


def daily_scorecard(
    messages: DataFrame,
    exports: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    runs: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Return item and violation counts per SLA and UTC day, and whether the SLA was ``met``.

    An SLA is met if there are no violations or the ``fault_rate`` is below its ``max_rate``.
    """
    order_counts = orders.groupBy(
        utc_date("order_ts").alias("day"), "customer_id"
    ).count()
    joined_orders = order_counts.join(
        customers.select("customer_id", lit(True).alias("known")), "customer_id", "left"
    )
    orphan_count = F.sum(when(col("known"), 0).otherwise(col("count")))
    daily_compliance = schema_compliance(messages).withColumnRenamed(
        "arrival_date", "day"
    )
    noncompliant_count = F.sum(col("messages") - col("compliant"))
    incomplete_count = count_if(
        greatest(*[col(name).isNull() for name in REQUIRED_FIELDS])
    )
    dated_exports = exports.withColumn("day", utc_date("landed_at"))
    dated_runs = runs.withColumn("day", utc_date("due_ts"))

    sla_metrics = [
        _aggregate_service_level(
            "schema_compliance",
            daily_compliance,
            F.sum("messages"),
            noncompliant_count,
            MAX_NONCOMPLIANT_RATE,
        ),
        _aggregate_service_level(
            "required_fields",
            dated_exports,
            count("*"),
            incomplete_count,
            MAX_NULL_RATE,
        ),
        _aggregate_service_level(
            "orders_have_customers",
            joined_orders,
            F.sum("count"),
            orphan_count,
            MAX_ORPHAN_RATE,
        ),
        _aggregate_service_level(
            "runs_on_time", dated_runs, count("*"), count_if(is_breach(as_of)), 0.0
        ),
    ]
    rate = col("faults") / col("items")
    meets_sla = (col("faults") == 0) | (rate < col("max_rate"))
    return reduce(DataFrame.union, sla_metrics).withColumns(
        {"fault_rate": rate, "met": meets_sla}
    )


def _aggregate_service_level(
    sla_name: str,
    df: DataFrame,
    item_count: Column,
    violation_count: Column,
    max_rate: float,
) -> DataFrame:
    by_day = df.filter(col("day").isNotNull()).groupBy(
        lit(sla_name).alias("service_level"), "day"
    )
    return by_day.agg(
        item_count.alias("items"),
        violation_count.alias("faults"),
        lit(max_rate).alias("max_rate"),
    )
