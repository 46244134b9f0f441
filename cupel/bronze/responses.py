"""Ingest saved responses from a paginated REST API into Bronze."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, posexplode, when
from pyspark.sql.types import ArrayType, LongType, StructType, VariantType

from cupel.bronze.batch import to_bronze
from cupel.functions.dates import utc_date
from cupel.functions.payloads import parse_object, typed_fields, with_payload
from cupel.schemas import EXTENDED_TRANSACTION, struct_of
from cupel.session import run_concurrently
from cupel.sources.tables import Table

# Parse elements as variants first, so that one malformed element cannot invalidate the whole page.
_PAGE_SCHEMA = struct_of(page=LongType(), data=ArrayType(VariantType()))


def _is_successful() -> Column:
    return col("http_status").eqNullSafe(200)


def extract_response_records(
    responses: DataFrame, schema: StructType = EXTENDED_TRANSACTION
) -> DataFrame:
    """Explode the ``data`` array of each successful, complete response into one row per element."""
    pages = with_payload(responses.filter(_is_successful()), "body", _PAGE_SCHEMA)
    elements = pages.select(
        "response_id",
        "fetched_at",
        "payload.page",
        posexplode("payload.data").alias("position", "element"),
    )
    return elements.select(
        "response_id",
        "position",
        "page",
        "fetched_at",
        *typed_fields(col("element"), schema)
    )


def get_invalid_responses(responses: DataFrame) -> DataFrame:
    """Return responses that failed or have no parseable ``data`` array, with all their columns and a ``reason``."""
    is_missing_data = parse_object(col("body"), _PAGE_SCHEMA)["data"].isNull()
    reason = when(_is_successful(), "no_page").otherwise("request_failed")
    return responses.filter(~_is_successful() | is_missing_data).withColumn(
        "reason", reason
    )


def ingest_responses(
    responses: DataFrame,
    target: Table,
    quarantine: Table,
    schema: StructType = EXTENDED_TRANSACTION,
) -> None:
    """Load full days of responses, overwriting those date partitions in the target and quarantine tables."""
    fetch_date = utc_date("fetched_at")
    dated_responses = responses.withColumn("ingestion_date", fetch_date)
    days = target.partitions_of(dated_responses)
    # Each response holds many records, so shuffle once before exploding to parallelize parsing and cluster by date.
    records = extract_response_records(
        responses.repartitionByRange("fetched_at", "response_id"), schema
    )
    run_concurrently(
        target.spark,
        partial(
            target.replace_partitions,
            to_bronze(records, fetch_date),
            days,
            clustered=True,
        ),
        partial(
            quarantine.replace_partitions, get_invalid_responses(dated_responses), days
        ),
    )
