"""Validate rows against named data quality rules. A rule is a row-level SQL condition that is true for invalid rows."""

import operator
from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

Rules = Mapping[str, str]

REJECTION_REASONS = "_motivo_rejeicao"

# Spark failures surface as PySpark exceptions or as raw Java errors, e.g. for an invalid pattern.
SPARK_ERRORS = (PySparkException, Py4JJavaError)


class Split(NamedTuple):
    valid: DataFrame
    rejected: DataFrame


def make_nulls_fail(rules: Rules) -> Rules:
    """Rewrite the rules so that a null condition also counts as a violation."""
    return {name: f"({condition}) IS NOT FALSE" for name, condition in rules.items()}


def breaks(condition: str) -> Column:
    """Return a boolean column that flags rule violations. A null condition is treated as false."""
    return F.coalesce(F.expr(condition), F.lit(False))


def passes(rules: Rules) -> Column:
    """Return a non-null boolean column that is true where no rule is violated."""
    return reduce(
        operator.and_, (~breaks(condition) for condition in rules.values()), F.lit(True)
    )


def split(df: DataFrame, rules: Rules) -> Split:
    """Split a batch or streaming DataFrame into disjoint valid and rejected rows, without a shuffle.

    Rejected rows get a ``_motivo_rejeicao`` column listing all rules they violate, in rule order.
    """
    rule_names = F.array(*map(F.lit, rules)).cast("array<string>")
    violations = F.array(*map(breaks, rules.values())).cast("array<boolean>")
    reasons = F.filter(rule_names, lambda _, i: violations[i])
    is_valid = passes(rules)
    return Split(
        df.where(is_valid), df.where(~is_valid).withColumn(REJECTION_REASONS, reasons)
    )


def build_quality_metrics(rules: Rules) -> dict[str, Column]:
    """Build the aggregates ``n_rows``, ``n_rejected`` and ``n_failed`` (an array of violation counts per rule)."""
    violation_counts = F.array(
        *(F.count_if(breaks(condition)) for condition in rules.values())
    ).cast("array<bigint>")
    return {
        "n_rows": F.count("*"),
        "n_rejected": F.count_if(~passes(rules)),
        "n_failed": violation_counts,
    }


def is_row_condition(df: DataFrame, condition: str) -> bool:
    """Check whether ``condition`` is a deterministic boolean expression on a single row of ``df``. No data is read."""
    empty_df = (
        df.sparkSession.range(0)
        .select(F.lit(None).cast(df.schema).alias("row"))
        .select("row.*")
    )
    try:
        # A filter rejects aggregates, window functions and generators, which a projection would accept.
        result_df = empty_df.where(F.expr(condition)).select(F.expr(condition))
    except SPARK_ERRORS:
        return False
    plan = result_df._jdf.queryExecution().analyzed()
    is_boolean = [field.dataType for field in result_df.schema] == [BooleanType()]
    return is_boolean and plan.deterministic() and plan.subqueriesAll().isEmpty()


def require_row_conditions(df: DataFrame, rules: Rules) -> None:
    invalid_rules = [
        name for name, condition in rules.items() if not is_row_condition(df, condition)
    ]
    if invalid_rules:
        raise ValueError(
            f"These rules are not repeatable boolean conditions on one row: {', '.join(invalid_rules)}."
        )
