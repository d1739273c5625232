"""Validate the models against their declared expectations.

Each check scans a model once, regardless of how many columns or rules it covers.
"""

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daymark.functions.decimals import zero_if_null
from daymark.models.graph import Models
from daymark.operators.days import daily_group_sizes
from daymark.operators.frames import union_all
from daymark.quality.expectations import (
    ERROR,
    AcceptedValues,
    Expectations,
    Rule,
    get_expectations,
)
from daymark.session import JobPool
from daymark.sources.storage import materialize

DeclaredCheck = Callable[[DataFrame, Sequence], DataFrame]


def null_checks(rows: DataFrame, required: Sequence[str]) -> DataFrame:
    """Count the nulls in each required column."""
    tests = [(column, ERROR, F.col(column).isNull()) for column in required]
    return _count_failures(rows, "column_name", tests)


def rule_checks(rows: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Count the rows that violate each rule."""
    tests = [(rule.name, rule.severity, ~F.expr(rule.condition)) for rule in rules]
    return _count_failures(rows, "rule", tests)


def unique_key_checks(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Count the duplicate keys and the rows that share them."""
    if {"instrument", "position_date"} <= set(key):
        position_key = [column for column in key if column != "position_date"]
        key_counts = daily_group_sizes(rows, position_key, "position_date")
    else:
        key_counts = rows.groupBy(*key).count()
    duplicates = key_counts.where(F.col("count") > 1)
    return duplicates.agg(F.lit(ERROR).alias("severity"), *_failure_aggregates())


def accepted_value_checks(
    rows: DataFrame, accepted: Sequence[AcceptedValues]
) -> DataFrame:
    """Return the values outside each accepted list and the number of rows that contain them."""
    invalid_values = [
        F.when(~F.col(name).isin(*values), F.col(name)) for name, values, _ in accepted
    ]
    counts = (
        rows.where(F.coalesce(*invalid_values).isNotNull())
        .select(F.posexplode(F.array(*invalid_values)).alias("place", "value"))
        .dropna()
        .groupBy("place", "value")
        .count()
    )

    def build_result(index: int, constraint: AcceptedValues) -> Column:
        matches_index = F.col("place") == index
        return F.struct(
            F.lit(constraint.column).alias("column_name"),
            F.lit(constraint.severity).alias("severity"),
            F.count_if(matches_index).alias("failures"),
            zero_if_null(F.sum(F.when(matches_index, F.col("count")))).alias(
                "failing_rows"
            ),
            F.sort_array(F.collect_list(F.when(matches_index, F.col("value")))).alias(
                "bad_values"
            ),
        )

    results = [
        build_result(index, constraint) for index, constraint in enumerate(accepted)
    ]
    return counts.agg(F.array(*results).alias("results")).select(F.inline("results"))


def checks_for(expectations: Expectations) -> dict[DeclaredCheck, Sequence]:
    """Map each check required by a model's expectations to the constraints it validates."""
    declared = {
        null_checks: expectations.required,
        unique_key_checks: expectations.key,
        accepted_value_checks: expectations.accepted,
        rule_checks: expectations.rules,
    }
    return {
        check: constraints for check, constraints in declared.items() if constraints
    }


def run_check_on_models(check: DeclaredCheck, models: Models) -> DataFrame:
    """Run one type of check on all models that declare it and union the results.

    Each model runs as a separate job. In a single plan, Spark would re-optimize all of them after
    each stage.
    """

    def run_check(name: str, constraints: Sequence) -> DataFrame:
        df = models.for_columns(
            name,
            {
                identifier
                for constraint in constraints
                for identifier in _referenced_names(constraint)
            },
        )
        return materialize(
            check(df, constraints).select(F.lit(name).alias("model"), "*")
        )

    with JobPool(models.spark) as pool:
        futures = [
            pool.submit(run_check, name, constraints)
            for name, expectations in get_expectations(models.settings).items()
            if (constraints := checks_for(expectations).get(check))
        ]
    return union_all(future.result() for future in futures)


def _referenced_names(constraint: str | AcceptedValues | Rule) -> list[str]:
    """Return a superset of the column names that a constraint references."""
    if isinstance(constraint, Rule):
        return re.findall(r"\w+", constraint.condition.lower())
    return [constraint.column if isinstance(constraint, AcceptedValues) else constraint]


def _count_failures(
    rows: DataFrame, label_column: str, tests: list[tuple[str, str, Column]]
) -> DataFrame:
    """Return one row with a failure count for each (name, severity, failure condition)."""
    results = [
        F.struct(
            F.lit(name).alias(label_column),
            F.lit(severity).alias("severity"),
            F.count_if(failure_condition).alias("failures"),
        )
        for name, severity, failure_condition in tests
    ]
    return rows.agg(F.array(*results).alias("results")).select(F.inline("results"))


def _failure_aggregates() -> list[Column]:
    return [
        F.count("*").alias("failures"),
        zero_if_null(F.sum("count")).alias("failing_rows"),
    ]
