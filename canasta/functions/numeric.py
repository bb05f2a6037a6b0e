"""Exact means, rates and half-away-from-zero rounding as aggregate expressions.

Spark's ``avg`` of a decimal rounds its result to a fixed scale and a double
mean carries binary error, so rounding either one a second time can move a
tie by one in the last digit. These helpers instead sum exact integers (cents,
counts, half-minutes) and round the ratio with integer arithmetic:

    q = sign(num) * floor((2 * |num| * 10^d + den) / (2 * den))

All of them are plain Column expressions, so they run inside one aggregate
with partial (map-side) aggregation and whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _scaled_half_away(num: Column, den: Column, digits: int) -> Column:
    """Integer round(num / den * 10**digits), ties away from zero; NULL unless den > 0."""
    scale = 10**digits
    a = F.abs(num).cast("long") * (2 * scale) + den
    b = den * 2
    # a - a % b is an exact multiple of b, so the double quotient is an exact integer.
    q = F.round((a - a % b) / b)
    return F.when(den > 0, F.signum(num) * q)


def round_ratio(num: Column, den: Column, digits: int) -> Column:
    """num / den rounded half away from zero to ``digits`` decimals, as a double."""
    return _scaled_half_away(num, den, digits) / float(10**digits)


def cents(c: Column | str) -> Column:
    """A decimal(…, 2) money column as a long count of cents."""
    return (_col(c) * 100).cast("long")


def money_mean(c: Column | str) -> Column:
    """Mean of a money column (NULLs skipped), rounded to cents, as decimal(12,2)."""
    c = _col(c)
    q = _scaled_half_away(F.sum(cents(c)), F.count(c), 0)
    return (q.cast("decimal(20,0)") / 100).cast("decimal(12,2)")


def round_money(num_cents: Column, den: Column) -> Column:
    """Cents total divided by ``den``, rounded to cents, as decimal(12,2)."""
    q = _scaled_half_away(num_cents, den, 0)
    return (q.cast("decimal(20,0)") / 100).cast("decimal(12,2)")


def exact_mean(c: Column | str) -> Column:
    """Unrounded mean as a double: the exact sum divided once by the count."""
    c = _col(c)
    return F.try_divide(F.sum(c).cast("double"), F.count(c).cast("double"))


def pct(cond: Column, den: Column, digits: int = 1) -> Column:
    """100 × (rows where ``cond``) ÷ ``den``, rounded half away from zero."""
    return round_ratio(F.count_if(cond) * 100, den, digits)


def eta_sum(min_col: Column | str, max_col: Column | str) -> Column:
    """min + max minutes as a long, NULL unless both are set (twice the midpoint)."""
    return _col(min_col).cast("long") + _col(max_col).cast("long")


def eta_mean(min_col: Column | str, max_col: Column | str, digits: int = 1) -> Column:
    """Mean ETA midpoint over rows having both bounds, rounded half away from zero."""
    s = eta_sum(min_col, max_col)
    return round_ratio(F.sum(s), F.count(s) * 2, digits)


def eta_exact_mean(min_col: Column | str, max_col: Column | str) -> Column:
    """Unrounded mean ETA midpoint over rows having both bounds."""
    s = eta_sum(min_col, max_col)
    return F.try_divide(F.sum(s).cast("double"), (F.count(s) * 2).cast("double"))
