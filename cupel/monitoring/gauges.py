"""Export the status of every quality check as gauges in Prometheus text format for alerting."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    format_string,
    inline,
    lit,
    replace,
    struct,
)

from cupel.quality.history import CHECK_KEY
from cupel.quality.results import is_blocking

# Escape sequences for label values. The backslash comes first, since the other replacements add backslashes.
_ESCAPES = {"\\": "\\\\", '"': '\\"', "\n": "\\n"}


def build_check_gauges(history: DataFrame) -> DataFrame:
    """Return one row per check and ``gauge``, with the ``value`` from the check's latest run.

    If that run has multiple results, such as one per date, the worst result is used.
    """
    result = struct(
        "run_ts",
        is_blocking().alias("blocking"),
        (~col("passed")).alias("failed"),
        col("metric_value").alias("value"),
        "threshold",
    )
    gauges = [
        struct(
            lit(f"cupel_check_{name}").alias("gauge"),
            col("latest")[name].cast("double").alias("value"),
        )
        for name in ("blocking", "failed", "value", "threshold")
    ]
    return (
        history.groupBy(*CHECK_KEY)
        .agg(F.max(result).alias("latest"))
        .select(*CHECK_KEY, inline(array(*gauges)))
    )


def write_gauges(gauges: DataFrame, output_dir: str) -> None:
    """Write gauges as text files to a new directory. Every column except ``gauge`` and ``value`` becomes a label."""
    labels = [
        format_string(f'{name}="%s"', _escape_label_value(col(name)))
        for name in gauges.drop("gauge", "value").columns
    ]
    formatted_value = replace(col("value").cast("string"), lit("Infinity"), lit("Inf"))
    line = format_string("%s{%s} %s", "gauge", concat_ws(",", *labels), formatted_value)
    # The Prometheus format requires all lines for a gauge to be contiguous.
    gauges.select(line.alias("line")).sortWithinPartitions("line").write.text(
        output_dir
    )


def _escape_label_value(text: Column) -> Column:
    for character, escape in _ESCAPES.items():
        text = replace(text, lit(character), lit(escape))
    return text
