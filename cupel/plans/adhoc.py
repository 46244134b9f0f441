"""SQL over the layers by name: the table ``silver.transactions`` is the view ``silver_transactions``."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from cupel.sources.lake import LAYERS, Lake

# Bronze and Silver row counts per store, with total revenue and the highest-revenue day from Gold.
STORE_OVERVIEW = """
SELECT stores.store_id,
       stores.store_name,
       coalesce(bronze.row_count, 0) AS bronze_rows,
       coalesce(silver.row_count, 0) AS silver_rows,
       CAST(coalesce(gold.revenue, 0) AS DECIMAL(28, 2)) AS revenue,
       gold.best_day
FROM stores
LEFT JOIN (SELECT store_id, count(*) AS row_count FROM bronze_transactions GROUP BY store_id) bronze USING (store_id)
LEFT JOIN (SELECT store_id, count(*) AS row_count FROM silver_transactions GROUP BY store_id) silver USING (store_id)
LEFT JOIN (
    SELECT store_id, sum(revenue) AS revenue, min_by(event_date, struct(-revenue, event_date)) AS best_day
    FROM gold_store_daily
    GROUP BY store_id
) gold USING (store_id)
"""


def read_lake_tables(lake: Lake) -> dict[str, DataFrame]:
    """Return all existing Bronze, Silver, Gold, quarantine and quality tables, keyed by name."""
    names = [
        name
        for namespace in (*LAYERS, "quarantine", "quality")
        for name in lake.table_names(namespace)
    ]
    return {name: lake[name].read() for name in names if lake[name].exists()}


def run_sql(
    spark: SparkSession, statement: str, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Register tables as temporary views and run a SQL statement. The views remain available to later statements."""
    for name, df in tables.items():
        df.createOrReplaceTempView(f"`{name.replace('.', '_')}`")
    return spark.sql(statement)
