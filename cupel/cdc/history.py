"""Reconstruct customer history from the snapshot and the change log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, unix_millis, when

from cupel.cdc.apply import CUSTOMER_ATTRIBUTES, is_delete
from cupel.functions.dates import instant_of_millis
from cupel.functions.text import first_matching_condition_name
from cupel.operators.ordering import as_of_join
from cupel.operators.windows import Lead, Lag, RunningSum, SplitWindow

TRACKED_ATTRIBUTES = ("segment", "country")

_MIN_TIMESTAMP = -(2**63)


def _build_customer_states(
    snapshot: DataFrame,
    changes: DataFrame,
    attributes: Sequence[str],
    keep: Sequence[str],
) -> DataFrame:
    """Return every customer ``state``, including replays. Snapshot rows have a null ``lsn``, which sorts first."""
    initial = snapshot.select(
        "customer_id",
        struct(*attributes, lit(False).alias("is_deleted")).alias("state"),
    )
    values = [when(~is_delete(), col("after")[name]).alias(name) for name in attributes]
    state = struct(*values, is_delete().alias("is_deleted")).alias("state")
    return changes.select("customer_id", "lsn", state, *keep).unionByName(
        initial, allowMissingColumns=True
    )


def _deduplicate_states(states: DataFrame) -> DataFrame:
    return states.dropDuplicates(["lsn", "customer_id"])


def build_customer_scd2(
    snapshot: DataFrame,
    changes: DataFrame,
    attributes: Sequence[str] = TRACKED_ATTRIBUTES,
) -> DataFrame:
    """Build an SCD Type 2 dimension with one numbered version per period of unchanged tracked attributes.

    Deletes also create a version. ``valid_from`` is null for the snapshot version and ``valid_to`` for the current one.
    """
    states = _build_customer_states(snapshot, changes, attributes, ["ts_ms"])
    window = SplitWindow(states, ["customer_id"], ["lsn"])
    state_changes = (
        window.add(_deduplicate_states(states), earlier=Lag("state"))
        .filter(~col("state").eqNullSafe(col("earlier")))
        .select("customer_id", "lsn", "state", "ts_ms")
    )
    return window.add(
        state_changes, version=RunningSum(lit(1)), next_ms=Lead("ts_ms")
    ).select(
        "customer_id",
        col("version").cast("int"),
        "state.*",
        instant_of_millis(col("ts_ms")).alias("valid_from"),
        instant_of_millis(col("next_ms")).alias("valid_to"),
        col("next_ms").isNull().alias("is_current"),
    )


def attributes_at_order_time(
    orders: DataFrame,
    snapshot: DataFrame,
    changes: DataFrame,
    attributes: Sequence[str] = TRACKED_ATTRIBUTES,
) -> DataFrame:
    """Join each order to its customer's attributes as of the order time.

    ``basis`` is the source of the attributes (``change`` or ``snapshot``), or else ``deleted`` or ``unknown``.
    """
    # Snapshot rows get the minimum timestamp so they precede all changes. Orders with a null timestamp get it too.
    versions = _build_customer_states(snapshot, changes, attributes, ["ts_ms"]).select(
        "customer_id",
        coalesce("ts_ms", lit(_MIN_TIMESTAMP)).alias("millis"),
        struct("lsn", "state.*").alias("version"),
    )
    order_ms = coalesce(unix_millis("order_ts"), lit(_MIN_TIMESTAMP)).alias("millis")
    joined = as_of_join(
        orders.select("order_id", "customer_id", order_ms),
        versions,
        "customer_id",
        "millis",
        "version",
        "order_id",
    )
    version = col("version")
    basis_rules = {
        "unknown": version.isNull(),
        "snapshot": version["lsn"].isNull(),
        "deleted": version["is_deleted"],
        "change": lit(True),
    }
    values = [version[name].alias(name) for name in ("lsn", *attributes)]
    return joined.select(
        "order_id",
        "customer_id",
        first_matching_condition_name(basis_rules).alias("basis"),
        *values,
    )


def find_change_log_gaps(
    snapshot: DataFrame,
    changes: DataFrame,
    attributes: Sequence[str] = CUSTOMER_ATTRIBUTES,
) -> DataFrame:
    """Return changes that are inconsistent with the previous state, which indicates a missing change event."""
    states = _build_customer_states(snapshot, changes, attributes, ["op", "before"])
    window = SplitWindow(states, ["customer_id"], ["lsn"])
    states_with_prior = window.add(
        _deduplicate_states(states), prior=Lag(struct("lsn", "state"))
    )

    row_exists = col("prior.state.is_deleted").eqNullSafe(False)
    is_update_or_delete = col("op").isin("u", "d")
    before_image = struct(*[f"before.{name}" for name in attributes])
    prior_state = struct(*[f"prior.state.{name}" for name in attributes])
    fault_rules = {
        "already_exists": (col("op") == "c") & row_exists,
        "missing_row": is_update_or_delete & ~row_exists,
        "before_mismatch": is_update_or_delete
        & col("before").isNotNull()
        & ~before_image.eqNullSafe(prior_state),
    }
    audited = states_with_prior.select(
        "lsn",
        "customer_id",
        "op",
        first_matching_condition_name(fault_rules).alias("fault"),
        col("prior.lsn").alias("previous_lsn"),
    )
    return audited.filter(col("fault").isNotNull())
