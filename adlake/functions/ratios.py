"""Null-safe ratios and exact money sums.

A ratio is NULL when either operand is NULL or the denominator is zero; a
missing measure is never treated as zero.  Money is reported with at most four
decimals; summing it as a double would make totals depend on row order (and
therefore on partitioning), so money is summed exactly as an integer count of
1/10000 units and converted back to a double once, at the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Money is carried with four decimals (the landing type is decimal(18,4)).
MONEY_UNITS = 10_000


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_ratio(num: Column | str, den: Column | str, scale: float | None = None) -> Column:
    """num / den as a double; NULL when either is NULL or den is 0."""
    r = F.try_divide(col_of(num).cast("double"), col_of(den).cast("double"))
    return r * F.lit(float(scale)) if scale is not None else r


def money_units(c: Column | str) -> Column:
    """A money value as an exact bigint number of 1/10000 units."""
    return F.round(col_of(c).cast("double") * MONEY_UNITS).cast("long")


def units_to_money(c: Column | str) -> Column:
    return col_of(c).cast("double") / F.lit(float(MONEY_UNITS))


def money_sum(c: Column | str) -> Column:
    """Exact, order-independent sum of a money column, returned as a double.

    NULLs are skipped; the sum is NULL only when every input is NULL.
    """
    return units_to_money(F.sum(money_units(c)))
