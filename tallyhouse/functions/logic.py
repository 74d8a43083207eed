"""Expressions for conditional logic, enum ordering, pagination and ntile bucketing."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    asc_nulls_last,
    call_function,
    col,
    desc_nulls_last,
    greatest,
    lit,
    nullif,
    when,
)


def first_match(
    cases: Iterable[tuple[Column, Column | str]], otherwise: Column | str | None = None
) -> Column:
    """Return the label of the first case whose condition is true, treating null as false."""
    (condition, label), *remaining_cases = cases
    case_expr = when(condition, label)
    for condition, label in remaining_cases:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(otherwise)


def matches_ids(**keys: int | None) -> Column:
    """Build a predicate that matches all the given ids, ignoring any that are None."""
    predicate = lit(True)
    for name, value in keys.items():
        if value is not None:
            predicate &= col(name) == value
    return predicate


def enum_sort_keys(
    column: str, values: Sequence[str], descending: bool = False
) -> list[Column]:
    """Return keys that sort by ``values`` order, then unlisted values by code point, then nulls."""
    direction = desc_nulls_last if descending else asc_nulls_last
    return [direction(enum_ordinal(column, values)), direction(column)]


def enum_ordinal(column: str, values: Sequence[str]) -> Column:
    """Return the 1-based index of the column's value in ``values``, or null if it is not listed."""
    return nullif(array_position(lit(list(values)), col(column)), lit(0))


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division without converting to floating point."""
    return call_function("div", dividend, lit(divisor))


def page_number(row_number: Column, page_size: int) -> Column:
    """Return the 1-based page number for a 1-based ``row_number``."""
    return integer_divide(row_number - 1, page_size) + 1


def ntile_bucket(row_number: Column, row_count: Column, num_buckets: int) -> Column:
    """Compute SQL ``ntile`` from a row number. Bucket sizes differ by at most one, larger first."""
    base_size = integer_divide(row_count, num_buckets)
    num_large_buckets = row_count % num_buckets
    in_large_bucket = row_number <= num_large_buckets * (base_size + 1)
    bucket = when(
        in_large_bucket, integer_divide(row_number - 1, base_size + 1)
    ).otherwise(
        integer_divide(row_number - 1 - num_large_buckets, greatest(base_size, lit(1)))
    )
    return (bucket + 1).cast("int")
