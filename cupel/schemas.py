"""Schemas for the records passed between layers."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def struct_of(**types: DataType) -> StructType:
    """Build a schema of nullable fields, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def select_fields(schema: StructType, *names: str) -> StructType:
    """Return a schema containing only the named fields, in the order given."""
    return StructType([schema[name] for name in names])


MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(28, 2)

# One paid line item of an order. `event_id` and `timestamp` (epoch milliseconds) identify the event.
TRANSACTION = struct_of(
    event_id=StringType(),
    timestamp=LongType(),
    amount=DoubleType(),
    customer_id=LongType(),
    order_id=LongType(),
    store_id=LongType(),
    product_id=LongType(),
    quantity=LongType(),
    event_type=StringType(),
    channel=StringType(),
    note=StringType(),
)

# The transaction schema plus the fields that JSON producers added later.
EXTENDED_TRANSACTION = StructType(
    [
        *TRANSACTION,
        StructField("coupon_code", StringType()),
        StructField("device", struct_of(model=StringType(), build=LongType())),
    ]
)

# A message as delivered by Spark's Kafka source.
MESSAGE = struct_of(
    key=BinaryType(),
    value=BinaryType(),
    topic=StringType(),
    partition=IntegerType(),
    offset=LongType(),
    timestamp=TimestampType(),
)

# Kafka metadata columns, in the sort order used to determine the latest of duplicate messages.
MESSAGE_ORDER = ("kafka_ts", "partition", "offset")

# The customer columns that a CDC event can set.
CUSTOMER_STATE = struct_of(
    full_name=StringType(),
    email=StringType(),
    phone=StringType(),
    segment=StringType(),
    country=StringType(),
    balance=MONEY,
)

SILVER_TRANSACTION = struct_of(
    record_id=LongType(),
    event_id=StringType(),
    event_time=TimestampType(),
    event_date=DateType(),
    amount=MONEY,
    customer_id=LongType(),
    order_id=LongType(),
    store_id=LongType(),
    product_id=LongType(),
    quantity=LongType(),
    event_type=StringType(),
    channel=StringType(),
)

# Event IDs are reused, so Silver uses a composite key of event time and ID.
EVENT_KEY = ("event_time", "event_id")
