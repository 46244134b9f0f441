"""Range partitioning of any orderable type into ranges with roughly equal row counts."""

import json
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    from_json,
    get,
    lit,
    sort_array,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

_SAMPLES_PER_RANGE = 40


@dataclass(frozen=True)
class Ranges:
    """Sorted range boundaries for a struct column. They come from a small sample and affect only row placement."""

    value: Column
    cuts: list[dict[str, Any]]
    data_type: ArrayType

    @classmethod
    def of(
        cls, df: DataFrame, value: Column, num_ranges: int, row_count: int
    ) -> "Ranges":
        """Estimate boundaries for about ``num_ranges`` ranges. The sample size depends only on that number."""
        fraction = min(1.0, num_ranges * _SAMPLES_PER_RANGE / max(row_count, 1))
        step = max(1, round(fraction * row_count / num_ranges))
        sample = df.select(value.alias("value")).sample(fraction, seed=0)
        sorted_sample = sample.agg(sort_array(collect_list("value")).alias("values"))
        boundaries = F.filter(
            "values", lambda _, index: (index > 0) & (index % step == 0)
        )
        return cls(
            value,
            json.loads(sorted_sample.select(to_json(boundaries)).first()[0]),
            sorted_sample.schema["values"].dataType,
        )

    def numbered(self, df: DataFrame, index_col: str) -> DataFrame:
        """Add each row's range index: the number of boundaries at or below its value. It is monotonic in the value.

        Uses a binary search with one projection per step, which supports Spark codegen, unlike a loop over an array.
        """
        range_index = col(index_col)
        df = df.withColumns({"_sought": self.value, index_col: lit(0)})
        for bit in reversed(range(len(self.cuts).bit_length())):
            stride = 1 << bit
            pivots = from_json(
                lit(json.dumps(self.cuts[stride - 1 :: 2 * stride])), self.data_type
            )
            df = df.withColumn(
                index_col,
                2 * range_index
                + when(get(pivots, range_index) <= col("_sought"), 1).otherwise(0),
            )
        return df.drop("_sought")
