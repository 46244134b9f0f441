"""Daily time series operators. Inputs have one row per day and group, so the date range bounds each group's size."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode_outer,
    lead,
    lit,
    sequence,
    stddev_samp,
    try_subtract,
    unix_date,
    when,
)

# Relative differences below this are treated as rounding error from floating-point sums.
_FLOAT_TOLERANCE = 1e-12


def fill_missing_days(
    series: DataFrame, date_col: str, group_by: Sequence[str] = ()
) -> DataFrame:
    """Add a row of nulls for each missing date between a group's first and last dates."""
    next_date = lead(date_col).over(Window.partitionBy(*group_by).orderBy(date_col))
    spans = series.withColumn(
        "_until",
        when(col(date_col).isNotNull(), coalesce(next_date - 1, col(date_col))),
    )
    days = spans.withColumn("_day", explode_outer(sequence(date_col, "_until")))
    is_original = col("_day").eqNullSafe(col(date_col))
    values = [
        when(is_original, col(name)).alias(name)
        for name in series.columns
        if name not in {date_col, *group_by}
    ]
    return days.select(*group_by, col("_day").alias(date_col), *values)


@dataclass(frozen=True)
class TrailingBaseline:
    """A rolling baseline over the ``lookback`` rows, or calendar days, before each row of a series.

    It requires at least ``lookback / 2`` non-null values.
    """

    day: str
    by: tuple[str, ...] = ()
    lookback: int = 14
    by_calendar: bool = False

    def _over(self, aggregate: Column) -> Column:
        window = Window.partitionBy(*self.by).orderBy(unix_date(self.day))
        return aggregate.over(
            (window.rangeBetween if self.by_calendar else window.rowsBetween)(
                -self.lookback, -1
            )
        )

    def mean(self, value: Column | str) -> Column:
        """Return the baseline mean, or null if the window has too few values."""
        return when(
            self._over(count(value)) >= self.lookback / 2, self._over(avg(value))
        )

    def z_score(self, value: Column | str) -> Column:
        """Return the z-score using the baseline's mean and sample standard deviation, or null if it has no variance."""
        mean = self.mean(value)
        stddev = self._over(stddev_samp(value))
        return when(
            stddev > _FLOAT_TOLERANCE * F.abs(mean), try_subtract(value, mean) / stddev
        )


def exceeds_threshold(score: Column, threshold: float) -> Column:
    """Return whether a score exceeds the threshold by more than the floating-point tolerance; false for null."""
    return coalesce(score > threshold * (1 + _FLOAT_TOLERANCE), lit(False))
