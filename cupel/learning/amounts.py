"""Anomaly detection for transaction amounts, using a regression on list price and quantity."""

import math
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, covar_pop, exp, lit, log, try_divide

from cupel.functions.money import MAX_AMOUNT
from cupel.learning.models import StoredModel
from cupel.operators.joins import lookup_join

# Variance below this fraction of the total is treated as floating-point error.
_EPSILON = 1e-12


def priced_records(exports: DataFrame, products: DataFrame) -> DataFrame:
    """Return rows with a positive amount (up to ``MAX_AMOUNT``), quantity and list price, so their logs are defined."""
    prices = products.filter("list_price > 0").select(
        "product_id", col("list_price").cast("double")
    )
    sales = exports.filter(
        (col("amount") > 0) & (col("amount") <= MAX_AMOUNT) & (col("quantity") > 0)
    )
    return lookup_join(sales, prices, "product_id", "inner").select(
        "record_id", "amount", "list_price", "quantity"
    )


@dataclass(frozen=True)
class AmountModel(StoredModel):
    """Linear regression of ln(amount) on ln(list price) and ln(quantity).

    ``spread`` is the residual standard deviation, which is 0 for a perfect fit.
    """

    intercept: float = 0.0
    price_weight: float = 0.0
    quantity_weight: float = 0.0
    spread: float = 0.0

    @classmethod
    def fit(cls, records: DataFrame) -> "AmountModel":
        """Fit ordinary least squares on deduplicated records, using a single aggregation of means and covariances."""
        log_values = records.distinct().select(
            *[log(name).alias(name) for name in ("list_price", "quantity", "amount")]
        )
        index_pairs = list(combinations_with_replacement(range(3), 2))
        covariance_exprs = [
            covar_pop(log_values[i], log_values[j]) for i, j in index_pairs
        ]
        means, entries = log_values.agg(
            array(*map(avg, log_values.columns)), array(*covariance_exprs)
        ).first()
        if means[0] is None:
            return cls()

        covariance = np.zeros((3, 3))
        for (i, j), entry in zip(index_pairs, entries):
            covariance[i, j] = covariance[j, i] = entry
        # lstsq handles the singular matrix caused by a constant feature, such as a quantity that is always 1.
        weights = np.linalg.lstsq(
            covariance[:2, :2], covariance[:2, 2], rcond=_EPSILON
        )[0]
        residual_variance = covariance[2, 2] - weights @ covariance[:2, 2]
        residual_stddev = (
            math.sqrt(residual_variance)
            if residual_variance > _EPSILON * covariance[2, 2]
            else 0.0
        )
        return cls(
            float(means[2] - weights @ means[:2]), *weights.tolist(), residual_stddev
        )

    def anomalies(self, records: DataFrame, max_score: float = 3.0) -> DataFrame:
        """Return the distinct records whose absolute standardized residual exceeds ``max_score``."""
        fitted = (
            self.intercept
            + self.price_weight * log("list_price")
            + self.quantity_weight * log("quantity")
        )
        score = try_divide(log("amount") - fitted, lit(self.spread))
        outliers = records.filter(F.abs(score) > max_score).distinct()
        return outliers.select(
            "record_id",
            "amount",
            exp(fitted).alias("expected_amount"),
            score.alias("score"),
        )
