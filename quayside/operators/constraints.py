"""Table constraints as column expressions, for quarantining rows and counting violations.

A rule set maps each rule name to a condition that is true when a row violates the rule. As in SQL,
a condition that evaluates to null is not a violation.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Rules = dict[str, Column]


def not_null(columns: Iterable[str]) -> Rules:
    """Build a ``not_null:<column>`` rule for each column."""
    return {f"not_null:{name}": F.isnull(name) for name in columns}


def max_length(limits: Mapping[str, int]) -> Rules:
    """Build a ``max_length:<column>`` rule for each column, given its limit in characters."""
    return {
        f"max_length:{name}": F.length(name) > limit for name, limit in limits.items()
    }


def non_negative(columns: Iterable[str]) -> Rules:
    """Build a ``non_negative:<column>`` rule for each column."""
    return {f"non_negative:{name}": F.col(name) < 0 for name in columns}


def first_violation(rules: Rules) -> Column:
    """Return the name of the first rule a row violates, or null if the row is valid."""
    return F.coalesce(
        *[F.when(is_violated, name) for name, is_violated in rules.items()]
    )


def violates_any(rules: Rules) -> Column:
    """Return whether a row violates any of the rules."""
    return F.isnotnull(first_violation(rules))


def validate(df: DataFrame, rules: Rules) -> DataFrame:
    """Add the ``broken_rule`` column used by ``filter_valid`` and ``filter_invalid``."""
    return df.withColumn("broken_rule", first_violation(rules))


def filter_valid(validated_df: DataFrame) -> DataFrame:
    """Return the rows that passed validation."""
    return validated_df.filter("broken_rule IS NULL").drop("broken_rule")


def filter_invalid(validated_df: DataFrame) -> DataFrame:
    """Return the rows to quarantine, each with the first rule it violates."""
    return validated_df.filter("broken_rule IS NOT NULL")
