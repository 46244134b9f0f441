"""Data retention by layer: 90 days for Bronze, two years for Silver, and indefinite for Gold."""

import calendar
import logging
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_list, lit, when
from pyspark.sql.types import DateType

from cupel.sources.scratch import materialize
from cupel.sources.tables import Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RetentionPolicy:
    """A retention period in calendar years and days."""

    years: int = 0
    days: int = 0

    def cutoff(self, today: date) -> date:
        """Return the earliest date to retain."""
        year = today.year - self.years
        day = min(today.day, calendar.monthrange(year, today.month)[1])
        return date(year, today.month, day) - timedelta(days=self.days)


RETENTION_POLICIES = {
    "bronze": RetentionPolicy(days=90),
    "silver": RetentionPolicy(years=2),
    "gold": None,
}


def apply_retention(table: Table, layer: str, today: date) -> DataFrame:
    """Clear the date partitions that have expired under the layer's policy, without rewriting the others.

    Returns one row with the expired and kept row counts and the oldest kept date. Rows with a null date are kept.
    """
    df = table.read()
    if (
        not table.partition_by
        or df.schema[table.partition_by[0]].dataType != DateType()
    ):
        raise ValueError(f"The table at {table.path} is not partitioned by a date")
    policy = RETENTION_POLICIES[layer]
    partition_date = col(table.partition_by[0])
    is_expired = (
        (partition_date < policy.cutoff(today)).eqNullSafe(True)
        if policy
        else lit(False)
    )

    report = materialize(
        df.groupBy(partition_date)
        .count()
        .agg(
            lit(today).alias("as_of"),
            lit(layer).alias("layer"),
            coalesce(F.sum(when(is_expired, col("count"))), lit(0)).alias(
                "expired_rows"
            ),
            coalesce(F.sum(when(~is_expired, col("count"))), lit(0)).alias("kept_rows"),
            F.min(when(~is_expired, partition_date)).alias("oldest_kept"),
            collect_list(when(is_expired, partition_date)).alias("expired_dates"),
        )
    )
    report_row = report.first()
    table.clear_partitions(report_row["expired_dates"])
    log.info("Expired %d rows of %s", report_row["expired_rows"], table.path)
    return report.drop("expired_dates")
