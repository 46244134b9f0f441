"""Row count anomaly detection with a baseline for each hour of the week instead of one fixed threshold."""

from dataclasses import dataclass
from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    get,
    greatest,
    lit,
    sqrt,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    weekday,
)

from cupel.functions.dates import (
    MICROS_PER_HOUR,
    date_range,
    is_in_date_range,
    explode_periods,
    midnight,
    utc_date,
    utc_hour,
)
from cupel.learning.models import StoredModel

# Days below half or above twice the median daily row count are outliers (outages, sales) and don't affect the baseline.
_OUTLIER_DAY_THRESHOLD = 2.0
_BAND_DEVIATIONS = 3.0
# Cap the band at this many standard deviations of all hourly counts; otherwise noisy feeds would never be flagged.
_MAX_BAND_DEVIATIONS = 1.4


def hourly_counts(
    df: DataFrame, time_column: str, start_date: date, end_date: date
) -> DataFrame:
    """Count ``actual_rows`` per UTC ``hour_start`` over the inclusive date range, filling empty hours with 0."""
    start = lit(midnight(start_date))
    hour_index = call_function(
        "div", explode_periods(start, time_column), lit(MICROS_PER_HOUR)
    )
    counts = (
        df.filter(is_in_date_range(col(time_column), start_date, end_date))
        .groupBy(hour_index.alias("id"))
        .count()
    )
    all_hours = df.sparkSession.range(
        24 * len(date_range(start_date, end_date)), numPartitions=1
    )
    return all_hours.join(counts, "id", "left").select(
        timestamp_micros(unix_micros(start) + col("id") * MICROS_PER_HOUR).alias(
            "hour_start"
        ),
        coalesce("count", lit(0)).alias("actual_rows"),
    )


@dataclass(frozen=True)
class VolumeModel(StoredModel):
    """Predicts an hour's row count as its share of the weekday total, with a margin of ``band * sqrt(expected)``."""

    weekday_rows: list[float]
    hour_shares: list[float]
    band: float

    @classmethod
    def fit(
        cls, df: DataFrame, time_column: str, start_date: date, end_date: date
    ) -> "VolumeModel":
        """Fit the model on the inclusive date range. Only 24 counts per day are collected to the driver."""
        hours = (
            hourly_counts(df, time_column, start_date, end_date)
            .select(unix_seconds("hour_start"), "actual_rows")
            .collect()
        )
        counts = np.array([count for _, count in sorted(hours)], dtype=float).reshape(
            -1, 24
        )
        weekdays = np.array([day.weekday() for day in date_range(start_date, end_date)])

        daily_totals = counts.sum(axis=1)
        median = np.quantile(daily_totals, 0.5, method="higher")
        is_inlier = (daily_totals >= median / _OUTLIER_DAY_THRESHOLD) & (
            daily_totals <= median * _OUTLIER_DAY_THRESHOLD
        )
        # Add the mean of all inlier days as one extra observation per weekday to smooth weekdays with few samples.
        overall_mean = daily_totals[is_inlier].mean()
        weekday_means = np.array(
            [
                np.append(
                    daily_totals[is_inlier & (weekdays == day)], overall_mean
                ).mean()
                for day in range(7)
            ]
        )
        hour_shares = counts[is_inlier].sum(axis=0) / max(
            daily_totals[is_inlier].sum(), 1
        )

        expected = np.outer(weekday_means, hour_shares)
        poisson_std = np.sqrt(np.maximum(expected, 1))
        dispersion = np.sqrt(
            (
                ((counts - expected[weekdays]) / poisson_std[weekdays])[is_inlier] ** 2
            ).mean()
        )
        band = min(
            _BAND_DEVIATIONS * max(dispersion, 1),
            _MAX_BAND_DEVIATIONS * counts.std() / poisson_std.mean(),
        )
        return cls(weekday_means.tolist(), hour_shares.tolist(), float(band))

    def check(self, counts: DataFrame) -> DataFrame:
        """Add the expected row count, its bounds and an anomaly flag to the output of ``hourly_counts``."""
        weekday_mean = get(lit(self.weekday_rows), weekday(utc_date("hour_start")))
        expected = F.round(
            weekday_mean * get(lit(self.hour_shares), utc_hour("hour_start")), 6
        )
        margin = self.band * sqrt(greatest(expected, lit(1.0)))
        lower = greatest(expected - margin, lit(0.0))
        upper = expected + margin
        anomalous = ~col("actual_rows").between(lower, upper)
        return counts.withColumns(
            {
                "expected_rows": expected,
                "lower_bound": lower,
                "upper_bound": upper,
                "anomalous": anomalous,
            }
        )
