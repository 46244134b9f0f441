"""String cleaning and normalization helpers."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    btrim,
    coalesce,
    col,
    lit,
    lower,
    nullif,
    regexp_replace,
    trim,
    when,
)

UNKNOWN = "UNKNOWN"
WHITESPACE = " \t\r\n"


def column_named(name: str) -> Column:
    """Reference a top-level column by its literal name, which may contain dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def empty_to_null(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def strip(text: Column | str, characters: str = WHITESPACE) -> Column:
    """Trim the given characters from both ends of a string."""
    return btrim(text, lit(characters))


def extract_digits(text: Column | str) -> Column:
    """Remove all characters except the digits 0 to 9."""
    return regexp_replace(text, "[^0-9]+", "")


def label(text: Column | str) -> Column:
    """Normalize a category label by trimming spaces and lowercasing it. Empty labels become null."""
    return empty_to_null(lower(trim(text)))


def coalesce_unknown(text: Column | str) -> Column:
    """Replace null with ``UNKNOWN``. Normalized labels are lowercase, so it never collides with a real one."""
    return coalesce(text, lit(UNKNOWN))


def is_not_blank(text: Column) -> Column:
    """Check whether a string contains a non-whitespace character."""
    return text.rlike(r"\S")


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names of all true conditions, in the order given."""
    names = [when(condition, name) for name, condition in conditions.items()]
    return array_compact(array(*names).cast("array<string>"))


def first_matching_condition_name(conditions: Mapping[str, Column]) -> Column:
    """Return the name of the first true condition, or null if there is none."""
    return coalesce(*[when(condition, name) for name, condition in conditions.items()])
