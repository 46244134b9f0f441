"""Silver customers: contact normalization and identity resolution."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    lit,
    lower,
    posexplode,
    upper,
)

from cupel.functions.text import extract_digits, empty_to_null, strip
from cupel.operators.graphs import connected_components
from cupel.operators.joins import lookup_join

# An email or phone shared by more accounts than this is treated as a placeholder from a POS terminal or form.
PLACEHOLDER_ACCOUNT_THRESHOLD = 20


def normalize_customers(customers: DataFrame) -> DataFrame:
    """Trim text columns, normalize their case and convert blanks to nulls. This is idempotent."""
    normalized_cols = {
        "full_name": strip("full_name"),
        "email": lower(strip("email")),
        "phone": extract_digits("phone"),
        "segment": lower(strip("segment")),
        "country": upper(strip("country")),
    }
    return customers.withColumns(
        {name: empty_to_null(column) for name, column in normalized_cols.items()}
    )


def resolve_identities(
    customers: DataFrame, placeholder_threshold: int = PLACEHOLDER_ACCOUNT_THRESHOLD
) -> DataFrame:
    """Group accounts linked by a shared email or phone, directly or transitively.

    Returns each ``customer_id`` with its group's minimum ID as ``master_id``, and the ``group_size``.
    """
    components = connected_components(
        _build_shared_contact_edges(customers, placeholder_threshold)
    )
    groups = components.groupBy("component").agg(
        F.min("node").alias("master_id"), count("*").alias("group_size")
    )
    linked_accounts = lookup_join(components, groups, "component").withColumnRenamed(
        "node", "customer_id"
    )
    return customers.join(linked_accounts, "customer_id", "left").select(
        "customer_id",
        coalesce("master_id", "customer_id").alias("master_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )


def _build_shared_contact_edges(
    customers: DataFrame, placeholder_threshold: int
) -> DataFrame:
    """Build edges from each account to the lowest-ID account with the same contact.

    This yields the same connected components as linking every pair.
    """
    contact_values = array(lower(strip("email", " \t")), extract_digits("phone"))
    account_contacts = (
        customers.select(
            col("customer_id").alias("a"),
            posexplode(contact_values).alias("kind", "value"),
        )
        .filter(col("value") != "")
        .select("a", concat_ws(":", "kind", "value").alias("contact"))
    )
    shared_contacts = (
        account_contacts.groupBy("contact")
        .agg(F.min("a").alias("b"), count("*").alias("holders"))
        .filter(col("holders").between(2, placeholder_threshold))
    )
    return lookup_join(account_contacts, shared_contacts, "contact", "inner").select(
        "a", "b"
    )
