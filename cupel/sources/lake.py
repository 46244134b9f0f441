"""Table layout and partitioning for a data lake under a single root directory."""

from pyspark.sql import DataFrame, SparkSession

from cupel.operators.latest import Versioning
from cupel.schemas import EVENT_KEY, MESSAGE_ORDER
from cupel.sources.delta import DeltaTable
from cupel.sources.location import Location
from cupel.sources.scratch import create_scratch_folder
from cupel.sources.tables import Table

LAYERS = ("bronze", "silver", "gold")
TABLE_FORMATS = {table_cls.format: table_cls for table_cls in (Table, DeltaTable)}

# Partition columns by table. Bronze and quarantine tables default to the ingestion date, others to no partitioning.
PARTITIONING = {
    "bronze": ("ingestion_date",),
    "bronze.hourly_transactions": ("ingestion_date", "ingestion_hour"),
    "bronze.messages": ("topic", "batch_id"),
    "quarantine": ("ingestion_date",),
    "quarantine.customer_changes": ("batch_id",),
    "quarantine.dead_letters": ("batch_id",),
    "quarantine.late_messages": ("batch_id",),
    "quarantine.live_transactions": ("batch_id",),
    "silver.transactions": ("event_date",),
    "silver.live_events": ("batch_id",),
    "silver.live_transactions": ("event_date",),
    "silver.current_customers": ("bucket",),
    "gold.daily": ("event_date",),
    "gold.fact_transactions": ("date_key",),
    "gold.fact_orders": ("arrival",),
    "gold.live_store_daily": ("event_date",),
    "gold.region_daily": ("event_date",),
    "gold.segment_daily": ("event_date",),
    "gold.store_daily": ("event_date",),
    "gold.store_orders": ("order_date",),
    "quality.results": ("run_id",),
    "quality.hourly_rates": ("arrival_date",),
    "quality.refund_matches": ("batch_id",),
    "quality.partition_progress": ("slot",),
}

# Tables with frequent small upserts. They append new row versions instead of rewriting partitions.
VERSIONING = {
    "silver.live_transactions": Versioning(EVENT_KEY, MESSAGE_ORDER),
    "silver.current_customers": Versioning(("customer_id",), ("lsn",)),
}


class Lake:
    """Tables by name: ``lake["silver.transactions"]`` lies at ``<root>/silver/transactions``."""

    def __init__(
        self, spark: SparkSession, root: str, table_format: str = Table.format
    ):
        self.spark = spark
        self._table_class = TABLE_FORMATS[table_format]
        self.root = Location(spark, root)

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lake":
        """Create an empty temporary lake on shared storage that is deleted when the application exits."""
        return cls(spark, create_scratch_folder(spark, "lake").path)

    def __getitem__(self, name: str) -> Table:
        layer, table = name.split(".", 1)
        partition_by = PARTITIONING.get(name, PARTITIONING.get(layer, ()))
        return self._table_class(
            self.spark,
            (self.root / layer / table).path,
            partition_by,
            VERSIONING.get(name),
        )

    def table_names(self, layer: str) -> list[str]:
        """List the qualified names of the tables in a layer."""
        return [f"{layer}.{table}" for table in (self.root / layer).names("[!_.]*")]

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df`` and read it back."""
        table = self[name]
        table.overwrite(df)
        return table.read()

    def model_folder(self, name: str) -> Location:
        """Return the directory that stores the versions of a fitted model."""
        return self.root / "models" / name
