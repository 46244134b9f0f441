"""Erase the PII of deleted customers. Their transactions remain in Silver in anonymized form."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from cupel.cdc.apply import get_latest_changes
from cupel.functions.conversion import column_as
from cupel.operators.joins import lookup_join
from cupel.sources.tables import Table

log = logging.getLogger(__name__)

ERASED = "erased"

_PII_COLUMNS = ("customer_id", "note")


def erase_customers(changes: DataFrame, silver: Table, registry: Table) -> int:
    """Erase customers whose latest change in the full change log is a delete. Returns the number of rows anonymized.

    Only date partitions containing these customers are rewritten, and their old files are deleted. The ids are saved
    to ``registry`` so ``anonymize_deleted_customers`` can stop later loads and replays from restoring the PII. An
    interrupted run is safe to retry, but may leave partition copies in the table's ``_undo`` folder (path is logged).
    """
    registry.overwrite(
        get_latest_changes(changes).filter("is_deleted").select("customer_id")
    )
    deleted_ids = registry.read()
    date_column = silver.partition_by[0]
    with silver.exclusive():
        silver.settle()
        matched = lookup_join(
            silver.read().select(date_column, "customer_id"),
            deleted_ids,
            "customer_id",
            "left_semi",
        )
        counts_by_date = dict(matched.groupBy(date_column).count().collect())
        silver.rewrite(
            counts_by_date, lambda df: anonymize_deleted_customers(df, deleted_ids)
        )
    log.info(
        "Erased %d rows on %d dates of %s",
        sum(counts_by_date.values()),
        len(counts_by_date),
        silver.path,
    )
    return sum(counts_by_date.values())


def anonymize_deleted_customers(df: DataFrame, deleted_ids: DataFrame) -> DataFrame:
    """Null out the id and note of deleted customers in Bronze or Silver rows, and flag those rows as ``erased``."""
    deleted_lookup = deleted_ids.select(
        col("customer_id").alias("_customer"), lit(True).alias("_deleted")
    )
    join_key = column_as(
        df.schema, "customer_id", deleted_lookup.schema["_customer"].dataType
    )
    was_erased = col(ERASED) if ERASED in df.columns else lit(None)
    pii_columns = [name for name in _PII_COLUMNS if name in df.columns]
    masked_columns = {
        name: when(col("_deleted").isNull(), col(name)) for name in pii_columns
    }
    joined = lookup_join(
        df.withColumn("_customer", join_key), deleted_lookup, "_customer"
    )
    anonymized = joined.withColumns(
        masked_columns | {ERASED: coalesce("_deleted", was_erased, lit(False))}
    )
    return anonymized.drop("_customer", "_deleted")
