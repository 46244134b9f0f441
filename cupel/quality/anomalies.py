"""Anomaly reports that compare each day with a trailing baseline. To block on drift, see ``BaselineCheck``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, stddev_samp

from cupel.functions.money import safe_divide
from cupel.functions.text import first_matching_condition_name
from cupel.operators.series import (
    TrailingBaseline,
    exceeds_threshold,
    fill_missing_days,
)
from cupel.quality.checks import MAX_Z_SCORE


def detect_amount_drift(
    df: DataFrame,
    date_col: str = "event_date",
    value_col: str = "amount",
    lookback: int = 14,
    max_z: float = MAX_Z_SCORE,
) -> DataFrame:
    """Compute the daily mean and standard deviation, and flag drift in either against preceding days with data."""
    daily_stats = (
        df.filter(col(value_col).isNotNull())
        .groupBy(date_col)
        .agg(
            count("*").alias("amounts"),
            safe_divide(F.sum(value_col), count("*")).alias("mean_amount"),
            stddev_samp(value_col).alias("stddev_amount"),
        )
    )
    baseline = TrailingBaseline(date_col, lookback=lookback)
    scored_df = daily_stats.withColumns(
        {
            "mean_z": baseline.z_score("mean_amount"),
            "stddev_z": baseline.z_score("stddev_amount"),
        }
    )
    return scored_df.withColumn(
        "drifted",
        exceeds_threshold(greatest(F.abs("mean_z"), F.abs("stddev_z")), max_z),
    )


def detect_volume_spikes(
    df: DataFrame,
    date_col: str = "load_date",
    group_col: str = "source",
    lookback: int = 14,
    max_z: float = MAX_Z_SCORE,
) -> DataFrame:
    """Compare each source's daily row count with its trailing baseline. Days with no rows count as zero."""
    daily_counts = (
        df.filter(col(date_col).isNotNull())
        .groupBy(group_col, date_col)
        .agg(count("*").alias("row_count"))
    )
    baseline = TrailingBaseline(date_col, (group_col,), lookback)
    scored_df = (
        fill_missing_days(daily_counts, date_col, [group_col])
        .fillna(0, "row_count")
        .withColumns(
            {
                "baseline_mean": baseline.mean("row_count"),
                "z_score": baseline.z_score("row_count"),
            }
        )
    )
    z_score = col("z_score")
    status_conditions = {
        "unknown": z_score.isNull(),
        "spike": exceeds_threshold(z_score, max_z),
        "drop": exceeds_threshold(-z_score, max_z),
        "normal": lit(True),
    }
    return scored_df.withColumn(
        "verdict", first_matching_condition_name(status_conditions)
    )
