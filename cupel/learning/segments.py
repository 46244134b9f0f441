"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from dataclasses import dataclass, replace
from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    datediff,
    floor,
    lit,
    log1p,
    stddev_pop,
    when,
)

from cupel.functions.dates import utc_date
from cupel.functions.money import money_sum
from cupel.learning.models import StoredModel
from cupel.sources.scratch import materialize

# Grid cells per standard deviation, used to bin customers before clustering.
_GRID_RESOLUTION = 10


def customer_behaviour(orders: DataFrame, as_of_date: date) -> DataFrame:
    """Compute ``recency_days``, ``order_count`` and ``spend`` per customer. Spend excludes negative order totals."""
    total = col("total_amount")
    return (
        orders.dropna(subset=["customer_id", "order_ts"])
        .groupBy("customer_id")
        .agg(
            datediff(lit(as_of_date), utc_date(F.max("order_ts"))).alias(
                "recency_days"
            ),
            count("*").alias("order_count"),
            money_sum(when(total > 0, total)).alias("spend"),
        )
    )


def _features() -> list[Column]:
    return [col("recency_days").cast("double"), log1p("order_count"), log1p("spend")]


@dataclass(frozen=True)
class SegmentModel(StoredModel):
    """Standardization parameters for the three RFM features, and the cluster centroids in standardized units."""

    means: list[float]
    deviations: list[float]
    centres: list[list[float]]

    @classmethod
    def fit(cls, behaviour: DataFrame, num_segments: int = 5) -> "SegmentModel":
        """Fit k-means in two passes over the materialized output of ``customer_behaviour``.

        K-means iterates over weighted grid cells, whose count depends on the feature ranges rather than the number
        of customers. Segments are numbered in ascending order of spend.
        """
        moments = [array(*map(agg_func, _features())) for agg_func in (avg, stddev_pop)]
        means, stddevs = (
            [value or 0.0 for value in values]
            for values in behaviour.agg(*moments).first()
        )
        base_model = cls(means, stddevs, [[0.0] * len(means)])

        scaled = base_model._scaled()
        grid = behaviour.groupBy(
            array(*[floor(feature * _GRID_RESOLUTION) for feature in scaled]).alias(
                "cell"
            )
        )
        cell_mean = array_to_vector(array(*map(avg, scaled)))
        cells = materialize(
            grid.agg(cell_mean.alias("features"), count("*").alias("weight"))
        )
        num_segments = min(num_segments, cells.count())
        if num_segments < 2:
            return base_model
        kmeans_model = KMeans(
            k=num_segments, weightCol="weight", maxIter=30, tol=0.01, seed=0
        ).fit(cells)
        centroids = [centroid.tolist() for centroid in kmeans_model.clusterCenters()]
        return replace(
            base_model, centres=sorted(centroids, key=lambda centroid: centroid[-1])
        )

    def assign(self, behaviour: DataFrame) -> DataFrame:
        """Add ``cluster_id``, the index of the nearest centroid."""
        point = col("_point")
        distances = array(
            *[
                sum((point[axis] - value) ** 2 for axis, value in enumerate(centroid))
                for centroid in self.centres
            ]
        )
        nearest_index = array_position("_distances", array_min("_distances")) - 1
        with_distances = behaviour.withColumn(
            "_point", array(*self._scaled())
        ).withColumn("_distances", distances)
        return with_distances.select(
            *behaviour.columns, nearest_index.cast("int").alias("cluster_id")
        )

    def _scaled(self) -> list[Column]:
        factors = [1 / stddev if stddev else 0.0 for stddev in self.deviations]
        return [
            (feature - mean) * factor
            for feature, mean, factor in zip(_features(), self.means, factors)
        ]
