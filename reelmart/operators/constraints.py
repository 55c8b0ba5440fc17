"""Unique key, foreign key, not-null and length constraints, which Parquet does not enforce."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    inline,
    length,
    lit,
    struct,
    when,
)

from reelmart.operators.joins import lookup_join

NO_PARENT = "no_parent"


@dataclass(frozen=True)
class NotNull:
    """The column must not be null."""

    column: str
    name = "not_null"

    def holds(self) -> Column:
        return col(self.column).isNotNull()

    def measured_length(self) -> Column:
        return lit(None).cast("int")


@dataclass(frozen=True)
class MaxLength:
    """The column must be null or have at most ``limit`` code points."""

    column: str
    limit: int
    name = "max_length"

    def holds(self) -> Column:
        return col(self.column).isNull() | (self.measured_length() <= self.limit)

    def measured_length(self) -> Column:
        return length(self.column)


Rule = NotNull | MaxLength
ParentTables = Mapping[str, DataFrame]


def satisfies_all_rules(rules: Sequence[Rule]) -> Column:
    """Return a predicate that is true for rows that satisfy every rule."""
    return reduce(and_, (rule.holds() for rule in rules), lit(True))


def filter_valid_rows(
    df: DataFrame, rules: Sequence[Rule], parents: ParentTables | None = None
) -> DataFrame:
    """Return the rows that satisfy all rules and foreign key constraints.

    ``parents`` maps each foreign key column to the table in which it is the unique key.
    """
    for rule in rules:
        df = df.filter(rule.holds())
    # Unlike a semi join, an inner join can broadcast a small batch and avoid shuffling a huge parent.
    for column, parent in (parents or {}).items():
        df = lookup_join(df, parent.select(column), [column])
    return df


def filter_invalid_rows(
    df: DataFrame, rules: Sequence[Rule], parents: ParentTables | None = None
) -> DataFrame:
    """Return exactly the rows that ``filter_valid_rows`` rejects, each with its ``reasons``."""
    reasons = [when(~rule.holds(), f"{rule.column}: {rule.name}") for rule in rules]
    checked = df
    for column, parent in (parents or {}).items():
        has_parent_col = f"_has_{column}"
        checked = lookup_join(
            checked,
            parent.select(column, lit(True).alias(has_parent_col)),
            [column],
            "left",
        )
        reasons.append(when(col(has_parent_col).isNull(), f"{column}: {NO_PARENT}"))
    return checked.filter(coalesce(*reasons).isNotNull()).select(
        *df.columns, array_compact(array(*reasons)).alias("reasons")
    )


def find_rule_violations(
    df: DataFrame, rules: Sequence[Rule], row_key: Sequence[str]
) -> DataFrame:
    """Return one row per violation: ``row_key`` plus ``column_name, rule_name, actual_length``."""
    violations = [
        when(
            ~rule.holds(),
            struct(
                lit(rule.column).alias("column_name"),
                lit(rule.name).alias("rule_name"),
                rule.measured_length().alias("actual_length"),
            ),
        )
        for rule in rules
    ]
    return filter_invalid_rows(df, rules).select(
        *row_key, inline(array_compact(array(*violations)))
    )


def find_duplicate_keys(df: DataFrame, key: Sequence[Column | str]) -> DataFrame:
    """Return the keys that occur in more than one row, with their row count in ``copies``."""
    return df.groupBy(*key).agg(count("*").alias("copies")).filter(col("copies") > 1)


def find_orphaned_references(
    children: DataFrame, parents: DataFrame, column: str
) -> DataFrame:
    """Return the values of ``column`` missing from ``parents``, with their ``child_rows`` count."""
    reference_counts = children.groupBy(column).agg(count("*").alias("child_rows"))
    return reference_counts.join(parents.select(column).distinct(), column, "left_anti")
