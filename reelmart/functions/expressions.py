"""General-purpose column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, explode, lit, sha2, to_json, unhex


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(column), lit(0))


def is_distinct_from(left: Column, right: Column) -> Column:
    """Test for null-safe inequality, like SQL's ``IS DISTINCT FROM``."""
    return ~left.eqNullSafe(right)


def digest(value: Column | str) -> Column:
    """Return the 32-byte SHA-256 hash of a string or array, for use in equality comparisons."""
    return unhex(sha2(to_json(array(value)), 256))


def evaluate_once(expr: Column) -> Column:
    """Force an expensive expression to be evaluated once per row. Use at most once per ``select``.

    Predicate pushdown inlines a projected expression into each downstream filter that references
    it, so a response body would be re-parsed for every condition. Wrapping it in a generator
    blocks the pushdown.
    """
    return explode(array(expr))
