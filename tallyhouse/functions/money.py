"""Exact decimal arithmetic. Monetary amounts are never computed in floating point."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, try_divide, try_mod

MONEY = "decimal(22,2)"
CENT = Decimal("0.01")


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def to_money(amount: Column | str) -> Column:
    """Cast ``amount`` to the decimal type used for all reported totals."""
    return _to_column(amount).cast(MONEY)


def null_to_zero(value: Column | str) -> Column:
    """Replace null with 0, preserving the data type of ``value``."""
    return coalesce(value, expr("0Y"))


def money_sum(amount: Column | str) -> Column:
    """Sum ``amount`` as ``MONEY``, returning 0 for empty or all-null input."""
    return to_money(null_to_zero(F.sum(amount)))


def to_cents(amount: Column | str) -> Column:
    """Convert ``amount`` to integer cents. Bigints aggregate much faster than wide decimals."""
    return (_to_column(amount) * 100).cast("bigint")


def from_cents(cents: Column | str) -> Column:
    """Convert integer cents to ``MONEY``, treating null as 0."""
    return to_money(null_to_zero(cents).cast("decimal(20,0)") * lit(CENT))


def rounded_ratio(
    numerator: Column | str, denominator: Column | str, dtype: str = MONEY
) -> Column:
    """Divide and round half away from zero to two decimals; return null if the denominator is 0.

    Spark's decimal division already rounds, and double rounding can be off by a cent.
    The quotient is therefore truncated exactly to three decimal places and rounded once.
    """
    thousandths = _to_column(numerator).cast("decimal(28,2)") * 1000
    divisor = to_money(denominator)
    truncated = try_divide(thousandths - try_mod(thousandths, divisor), divisor)
    return F.round(truncated.cast("decimal(28,0)") / 1000, 2).cast(dtype)


def percentage(part: Column | str, total: Column | str) -> Column:
    """Return ``part`` as a percentage of ``total`` to two decimals, or null if ``total`` is 0."""
    return rounded_ratio(_to_column(part) * 100, total)


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the unrounded quotient as a double, or 0 if the denominator is 0 or null."""
    return null_to_zero(
        try_divide(
            _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
        )
    )
