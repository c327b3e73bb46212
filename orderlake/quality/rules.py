"""Named data quality rules, evaluated together in a single pass over a table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    struct,
    when,
)

from orderlake.functions.parsing import is_blank
from orderlake.operators.frames import explode_records

PASS, WARN = "PASS", "WARN"


@dataclass(frozen=True, eq=False)
class Rule:
    """A condition, given as a Column or SQL expression, that every row should meet.

    Rows where the condition evaluates to null pass unless `null_fails` is set.
    """

    name: str
    condition: Column | str
    null_fails: bool = False

    def fails(self) -> Column:
        """Return a non-null boolean column that is true for rows that violate the rule."""
        predicate = (
            expr(self.condition) if isinstance(self.condition, str) else self.condition
        )
        return coalesce(~predicate, lit(self.null_fails))

    def fail_count(self) -> Column:
        """Count the rows that violate the rule."""
        return count_if(self.fails())


@dataclass(frozen=True)
class UniqueRule:
    """A uniqueness check on a set of columns. Nulls are treated as equal."""

    columns: Sequence[str]
    null_fails: ClassVar[bool] = False

    @property
    def name(self) -> str:
        return "unique:" + ",".join(self.columns)

    def fail_count(self) -> Column:
        """Count duplicates beyond the first row per key: a key with three rows adds two."""
        return count("*") - count_distinct(struct(*self.columns))


def not_null(column: str, allow_empty: bool = False) -> Rule:
    """Require a value to be non-null and, unless `allow_empty`, non-empty. Spaces are a value."""
    is_populated = col(column).isNotNull() if allow_empty else ~is_blank(col(column))
    return Rule(f"not_null:{column}", is_populated)


def positive(column: str, allow_zero: bool = False) -> Rule:
    """Require a positive value, or a non-negative one if `allow_zero` is set."""
    return Rule(
        f"positive:{column}", col(column) >= 0 if allow_zero else col(column) > 0
    )


def not_before(column: str, min_date: date) -> Rule:
    """Require a date on or after `min_date`."""
    return Rule(f"valid_{column}", col(column) >= lit(min_date))


def status(fail_count: str = "fail_count") -> Column:
    """Return a status column: `PASS` if there are no failures, otherwise `WARN`."""
    return when(col(fail_count) == 0, PASS).otherwise(WARN).alias("status")


def evaluate_rules(df: DataFrame, rules: Sequence[Rule | UniqueRule]) -> DataFrame:
    """Return one row per rule with `check_name`, `null_fails`, `status` and `fail_count`."""
    if not rules:
        return evaluate_rules(df, [Rule("", lit(True))]).limit(0)
    counts = df.agg(
        *(rule.fail_count().alias(f"_{index}") for index, rule in enumerate(rules))
    )
    results = explode_records(
        {
            "check_name": rule.name,
            "null_fails": rule.null_fails,
            "fail_count": col(f"_{index}"),
        }
        for index, rule in enumerate(rules)
    )
    return counts.select(results).select(
        "check_name", "null_fails", status(), "fail_count"
    )


def check_table(
    table_name: str, df: DataFrame, rules: Sequence[Rule | UniqueRule]
) -> DataFrame:
    """Evaluate the rules on a table and format the results for the data quality log."""
    table_name_col = lit(table_name).alias("table_name")
    return evaluate_rules(df, rules).select(
        table_name_col, "check_name", "status", "fail_count"
    )


def find_failing_rows(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return rows that violate any rule, with the violated rule names in `failed_checks`."""
    failed_checks = concat_ws(",", *(when(rule.fails(), rule.name) for rule in rules))
    return df.withColumn("failed_checks", failed_checks).filter(
        col("failed_checks") != ""
    )
