"""Filters that split rows into valid and invalid sets using named validation rules."""

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit

from cupel.functions.text import matching_condition_names


def passes_all_rules(rules: Mapping[str, Column]) -> Column:
    """Return whether every rule is true. A rule that evaluates to null counts as failed."""
    return coalesce(reduce(and_, rules.values()), lit(False))


def filter_valid_rows(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Return the rows that pass every rule. Each rule is a separate filter to allow predicate pushdown."""
    return reduce(DataFrame.where, rules.values(), df)


def filter_invalid_rows(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Return the rows that fail any rule, with all their columns plus the failed rule names in ``failed_flags``."""
    failure_conditions = {name: ~rule.eqNullSafe(True) for name, rule in rules.items()}
    return df.filter(~passes_all_rules(rules)).withColumn(
        "failed_flags", matching_condition_names(failure_conditions)
    )
