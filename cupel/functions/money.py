"""Exact monetary arithmetic. Amounts are decimals with cent precision, so totals don't depend on summation order."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide, when

from cupel.schemas import MONEY, MONEY_TOTAL

MAX_AMOUNT = 1e12


def to_money(amount: Column) -> Column:
    """Round an amount half-up to the nearest cent, returning null if it is negative, NaN or above ``MAX_AMOUNT``."""
    return when(amount.between(0, MAX_AMOUNT), amount.cast(MONEY))


def coalesce_zero(total: Column | str) -> Column:
    """Cast a total to ``MONEY_TOTAL``, replacing null with 0."""
    return coalesce(total, lit(0)).cast(MONEY_TOTAL)


def money_sum(amount: Column | str) -> Column:
    """Aggregate amounts into an exact sum, returning 0 if there are none."""
    return coalesce_zero(F.sum(amount))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide at full double precision, returning null if the denominator is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))
