"""Data quality check definitions.

Checks are declarative: each defines a single aggregate and how to evaluate it, so the runner can compute all of a
table's checks in one pass. Pass/fail decisions use unrounded values and inclusive thresholds.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    expr,
    format_string,
    greatest,
    lit,
    stddev_samp,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import (
    LongType,
    NumericType,
    StringType,
    StructType,
    TimestampType,
)

from cupel.functions.conversion import column_as, comparable_type, convert, is_present
from cupel.functions.dates import MICROS_PER_HOUR, instant_of_millis, explode_periods
from cupel.functions.money import safe_divide
from cupel.functions.text import column_named
from cupel.operators.series import TrailingBaseline, exceeds_threshold
from cupel.sources.files import CORRUPT_RECORD

# Only a failure whose severity is exactly "critical" blocks promotion.
CRITICAL, WARNING, INFO = SEVERITIES = ("critical", "warning", "info")

# The platform's SLA thresholds.
MAX_NULL_RATE = 0.0001
MAX_ORPHAN_RATE = 0.0005
MAX_STALENESS_HOURS = 24
MAX_NONCOMPLIANT_RATE = 0.001
MAX_Z_SCORE = 3

_TIMEZONE_SUFFIX_PATTERN = r":.*(Z|[+-][0-9:]{2,5})\z"


@dataclass(frozen=True)
class CheckContext:
    """The aggregates and metadata used to evaluate a check on a table or one group of its rows."""

    rows: Column
    value: Column
    schema: StructType
    as_of: datetime
    grouped_by: Sequence[str]


@dataclass(frozen=True)
class CheckOutcome:
    """A check's pass/fail status, metric value and human-readable details."""

    passed: Column
    metric: Column
    details: Column


@dataclass(frozen=True)
class Check(ABC):
    """Base class for data quality checks."""

    severity: str = field(default=CRITICAL, kw_only=True)

    def __post_init__(self) -> None:
        if self.severity not in SEVERITIES:
            raise ValueError(
                f"Severity '{self.severity}' is none of {', '.join(SEVERITIES)}"
            )

    @property
    @abstractmethod
    def name(self) -> str:
        """The name under which results are saved."""

    @property
    @abstractmethod
    def threshold(self) -> float:
        """The threshold saved with each result."""

    def measure(self, schema: StructType) -> Column:
        """Return the aggregate expression that the check needs in addition to the row count."""
        return F.count("*")

    def merge(self, partial_values: Column) -> Column:
        """Return the aggregate expression that merges partial aggregates."""
        return F.sum(partial_values)

    @abstractmethod
    def assess(self, context: CheckContext) -> CheckOutcome:
        """Evaluate the aggregated value, which may be null if there are no rows."""


@dataclass(frozen=True)
class SchemaCheck(Check):
    """Check that the expected columns exist with exactly the expected types.

    Names are case-sensitive. Extra columns, column order and nullability are ignored.
    """

    expected: StructType

    name = "schema_compliance"
    threshold = 1.0

    def missing(self, actual: StructType) -> list[str]:
        """Return the sorted names of expected columns missing from ``actual``."""
        return sorted(name for name in self.expected.names if name not in actual.names)

    def mismatched(self, actual: StructType) -> dict[str, tuple[str, str]]:
        """Return the (expected, actual) types of each column with a type mismatch, sorted by column name."""
        type_pairs = {
            name: (
                self.expected[name].dataType.simpleString(),
                actual[name].dataType.simpleString(),
            )
            for name in sorted(set(self.expected.names) & set(actual.names))
        }
        return {name: pair for name, pair in type_pairs.items() if len(set(pair)) > 1}

    def assess(self, context: CheckContext) -> CheckOutcome:
        actual = context.schema
        violations = {
            "Missing columns": self.missing(actual),
            "Type mismatches": self.mismatched(actual),
        }
        details = " ".join(
            f"{kind}: {columns}." for kind, columns in violations.items() if columns
        )
        return CheckOutcome(lit(not details), lit(float(not details)), lit(details))


@dataclass(frozen=True)
class NullRateCheck(Check):
    """Check that a column's null rate is at most ``max_rate``. Empty strings and NaN are not null; empty input fails."""

    column: str
    max_rate: float = MAX_NULL_RATE

    @property
    def name(self) -> str:
        return f"null_rate:{self.column}"

    @property
    def threshold(self) -> float:
        return self.max_rate

    def measure(self, schema: StructType) -> Column:
        return count_if(column_named(self.column).isNull())

    def assess(self, context: CheckContext) -> CheckOutcome:
        null_count = context.value
        row_count = context.rows
        rate = try_divide(null_count, row_count)
        details = format_string(
            "%s/%s nulls (%s%%)",
            null_count,
            row_count,
            _format_percent(null_count, row_count),
        )
        return CheckOutcome(
            coalesce(rate <= self.max_rate, lit(False)),
            coalesce(F.round(rate, 6), lit(1.0)),
            when(row_count > 0, details).otherwise(
                "Empty table — possible upstream failure"
            ),
        )


class FailureRateCheck(Check):
    """Base class for checks that limit the fraction of failing rows to ``max_rate``. Empty input passes."""

    max_rate: float
    fault: str

    @property
    def threshold(self) -> float:
        return self.max_rate

    def assess(self, context: CheckContext) -> CheckOutcome:
        failure_count = coalesce(context.value, lit(0))
        row_count = greatest(context.rows, lit(1))
        return CheckOutcome(
            failure_count / row_count <= self.max_rate,
            F.round(failure_count / row_count, 6),
            format_string(
                f"%s {self.fault} records (%s%%)",
                failure_count,
                _format_percent(failure_count, row_count),
            ),
        )


class KeyCheck(FailureRateCheck):
    """Base class for checks on per-key row counts. Pre-aggregation reduces even a hot key to a single row."""

    @abstractmethod
    def key(self) -> Column:
        """Return the grouping key expression."""

    @abstractmethod
    def with_faults(self, key_counts: DataFrame) -> DataFrame:
        """Add the failing row count (``_faulty``) to each ``_key`` and its total row count (``_rows``)."""


@dataclass(frozen=True)
class ReferentialCheck(KeyCheck):
    """Check that the orphan rate is at most ``max_rate``. An orphan's key is null, unparseable or has no parent row."""

    child_key: str
    parents: DataFrame = field(compare=False, repr=False)
    parent_key: str | None = None
    max_rate: float = MAX_ORPHAN_RATE

    fault = "orphan"

    @property
    def name(self) -> str:
        return f"referential_integrity:{self.child_key}→{self.parent_key or self.child_key}"

    def key(self) -> Column:
        return column_named(self.child_key)

    def with_faults(self, key_counts: DataFrame) -> DataFrame:
        parent_keys = self.parents.select(
            column_named(self.parent_key or self.child_key).alias("_parent")
        )
        key_type = key_counts.schema["_key"].dataType
        parent_type = parent_keys.schema["_parent"].dataType
        common_type = comparable_type(key_type, parent_type)
        parent_keys = parent_keys.select(
            convert(col("_parent"), parent_type, common_type or parent_type).alias(
                "_parent"
            )
        )
        join_condition = convert(col("_key"), key_type, common_type or key_type) == col(
            "_parent"
        )
        joined_df = key_counts.join(parent_keys.distinct(), join_condition, "left")
        return joined_df.withColumn(
            "_faulty", when(col("_parent").isNull(), col("_rows"))
        )


@dataclass(frozen=True)
class UniqueCheck(KeyCheck):
    """Check that the fraction of duplicates (rows after a key's first) is at most ``max_rate``. Nulls compare equal."""

    columns: Sequence[str]
    max_rate: float = 0.0

    fault = "duplicate"

    @property
    def name(self) -> str:
        return f"unique:{','.join(self.columns)}"

    def key(self) -> Column:
        return struct(*map(column_named, self.columns))

    def with_faults(self, key_counts: DataFrame) -> DataFrame:
        return key_counts.withColumn("_faulty", col("_rows") - 1)


@dataclass(frozen=True)
class RuleCheck(FailureRateCheck):
    """Check that a SQL condition is false for at most ``max_rate`` of the rows. Nulls are left to ``NullRateCheck``."""

    rule: str
    condition: str
    max_rate: float = 0.0

    fault = "failing"

    @property
    def name(self) -> str:
        return f"rule:{self.rule}"

    def measure(self, schema: StructType) -> Column:
        return count_if(~expr(self.condition))


@dataclass(frozen=True)
class ComplianceCheck(FailureRateCheck):
    """Check that the fraction of rows that are malformed or have a type mismatch is at most ``max_rate``."""

    expected: StructType
    max_rate: float = MAX_NONCOMPLIANT_RATE

    name = "schema_compliance"
    fault = "noncompliant"

    def measure(self, schema: StructType) -> Column:
        return count_if(~conforms_to_schema(schema, self.expected))


def conforms_to_schema(schema: StructType, expected: StructType) -> Column:
    """Return whether a row is well-formed and each expected value is either missing or convertible to its type."""
    is_compliant = ~is_present(schema, CORRUPT_RECORD)
    for column in expected:
        is_compliant &= column_as(
            schema, column.name, column.dataType
        ).isNotNull() | ~is_present(schema, column.name)
    return is_compliant


@dataclass(frozen=True)
class VolumeCheck(Check):
    """Check that the row count is within fixed bounds. By default, a failure warns without blocking promotion."""

    min_rows: int
    max_rows: int
    severity: str = field(default=WARNING, kw_only=True)

    name = "volume_check"

    @property
    def threshold(self) -> float:
        return self.max_rows

    def assess(self, context: CheckContext) -> CheckOutcome:
        return CheckOutcome(
            context.rows.between(self.min_rows, self.max_rows),
            context.rows,
            format_string(
                f"Row count %s vs expected [{self.min_rows}, {self.max_rows}]",
                context.rows,
            ),
        )


@dataclass(frozen=True)
class FreshnessCheck(Check):
    """Check that a column's latest timestamp is at most ``max_hours`` before the run's ``as_of`` time.

    Staleness is negative for a future timestamp and infinite if there is none. Naive timestamps are treated as UTC,
    and integers (including integer strings) as epoch milliseconds. Unparseable values are ignored.
    """

    column: str
    max_hours: float = MAX_STALENESS_HOURS

    @property
    def name(self) -> str:
        return f"freshness:{self.column}"

    @property
    def threshold(self) -> float:
        return self.max_hours

    def measure(self, schema: StructType) -> Column:
        value = column_named(self.column)
        data_type = schema[self.column].dataType
        if data_type == TimestampType():
            return F.max(value)
        if isinstance(data_type, NumericType | StringType):
            from_millis = instant_of_millis(convert(value, data_type, LongType()))
            return F.max(
                coalesce(from_millis, _parse_timestamp(value))
                if data_type == StringType()
                else from_millis
            )
        return concat(F.max(value).cast("timestamp_ntz").cast("string"), lit("Z")).cast(
            "timestamp"
        )

    def merge(self, partial_values: Column) -> Column:
        return F.max(partial_values)

    def assess(self, context: CheckContext) -> CheckOutcome:
        staleness_hours = (
            explode_periods(context.value, lit(context.as_of)) / MICROS_PER_HOUR
        )
        formatted_hours = coalesce(
            staleness_hours.cast("decimal(20,1)").cast("string"), lit("inf")
        )
        return CheckOutcome(
            coalesce(staleness_hours <= self.max_hours, lit(False)),
            coalesce(F.round(staleness_hours, 2), lit(float("inf"))),
            format_string(
                f"Latest event %sh ago (SLA: {self.max_hours}h)", formatted_hours
            ),
        )


@dataclass(frozen=True)
class BaselineCheck(Check):
    """Check that a daily statistic is within ``max_z`` standard deviations of its mean over preceding calendar days.

    The metric is the z-score. It is null, and the check passes, if fewer than half of the lookback days have a value
    or the baseline has zero variance. The run must be grouped by date and include the lookback days.
    """

    lookback_days: int = field(default=14, kw_only=True)
    max_z: float = field(default=MAX_Z_SCORE, kw_only=True)

    @property
    def threshold(self) -> float:
        return self.max_z

    def assess(self, context: CheckContext) -> CheckOutcome:
        if not context.grouped_by:
            raise ValueError(
                f"{self.name} compares days, so it can't check a table as a whole"
            )
        baseline = TrailingBaseline(
            *context.grouped_by, lookback=self.lookback_days, by_calendar=True
        )
        z_score = baseline.z_score(context.value)
        details = format_string(
            "%s vs a usual %s",
            context.value.cast("double"),
            baseline.mean(context.value),
        )
        return CheckOutcome(
            ~exceeds_threshold(F.abs(z_score), self.max_z), z_score, details
        )


@dataclass(frozen=True)
class MeanDriftCheck(BaselineCheck):
    """Check a column's daily mean against its trailing baseline."""

    column: str

    @property
    def name(self) -> str:
        return f"mean_drift:{self.column}"

    def measure(self, schema: StructType) -> Column:
        return safe_divide(
            F.sum(column_named(self.column)), F.count(column_named(self.column))
        )


@dataclass(frozen=True)
class StddevDriftCheck(BaselineCheck):
    """Check a column's daily sample standard deviation against its trailing baseline. Only warns by default."""

    column: str
    severity: str = field(default=WARNING, kw_only=True)

    @property
    def name(self) -> str:
        return f"stddev_drift:{self.column}"

    def measure(self, schema: StructType) -> Column:
        return stddev_samp(column_named(self.column))


@dataclass(frozen=True)
class VolumeSpikeCheck(BaselineCheck):
    """Check the daily row count against its trailing baseline. Only warns by default."""

    severity: str = field(default=WARNING, kw_only=True)

    name = "volume_spike"


def _parse_timestamp(text: Column) -> Column:
    utc_text = concat(text.try_cast("timestamp_ntz").cast("string"), lit("Z"))
    has_date_prefix = text.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}")
    return when(
        has_date_prefix,
        when(text.rlike(_TIMEZONE_SUFFIX_PATTERN), text)
        .otherwise(utc_text)
        .try_cast("timestamp"),
    )


def _format_percent(count: Column, total: Column) -> Column:
    return try_divide(count * 100, total).cast("decimal(6,3)").cast("string")
