"""Exact money arithmetic and rounding, kept inside JVM expressions.

Raw money is a double holding two decimals.  Sums and means are computed on
whole cents (longs), and quotients are rounded half away from zero with integer
arithmetic, so results never depend on floating-point summation order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def cents(c: Column | str) -> Column:
    """A two-decimal money value as whole cents (long); null stays null."""
    col = F.col(c) if isinstance(c, str) else c
    return (col.cast("decimal(18,2)") * 100).cast("long")


def from_cents(c: Column | str, precision: int = 38) -> Column:
    """Whole cents back to a ``decimal(precision, 2)`` amount."""
    col = F.col(c) if isinstance(c, str) else c
    return (col.cast("decimal(38,0)") / 100).cast(f"decimal({precision},2)")


def div_half_up(num: Column, den: Column) -> Column:
    """``num / den`` for integers, rounded half away from zero; null when den is 0.

    Both operands are whole numbers (longs or decimals of scale 0).  The
    quotient is formed from an exact multiple, so no floating-point rounding is
    involved for magnitudes below 2**52.
    """
    d = den.cast("decimal(38,0)")
    n = num.cast("decimal(38,0)")
    doubled = F.abs(n) * 2 + F.abs(d)
    step = F.abs(d) * 2
    q = ((doubled - F.pmod(doubled, step)) / step).cast("decimal(38,0)")
    negative = (n < 0) != (d < 0)
    return F.when(d != 0, F.when(negative, -q).otherwise(q))


def ratio_half_up(num: Column, den: Column, scale: int, precision: int = 18) -> Column:
    """``num / den`` rounded half away from zero to ``scale`` places, as a decimal.

    ``num`` and ``den`` are whole numbers (for money, cents).
    """
    units = div_half_up(num.cast("decimal(38,0)") * (10**scale), den)
    return (units / (10**scale)).cast(f"decimal({precision},{scale})")


def mean_cents_half_up(sum_cents: Column, count: Column, precision: int = 12) -> Column:
    """Exact mean of cents rounded half away from zero to whole cents, as money."""
    return from_cents(div_half_up(sum_cents, count), precision)


def round_double(c: Column, places: int) -> Column:
    """Round a double half away from zero (on its shortest decimal form)."""
    return F.round(c, places)


def guarded_corr(x: Column | str, y: Column | str) -> Column:
    """Pearson correlation that yields null, never an error, for constant input."""
    xc = F.col(x) if isinstance(x, str) else x
    yc = F.col(y) if isinstance(y, str) else y
    both = xc.isNotNull() & yc.isNotNull()
    xs = F.when(both, xc.cast("double"))
    ys = F.when(both, yc.cast("double"))
    denom = F.stddev_samp(xs) * F.stddev_samp(ys)
    return F.when(
        (F.count(xs) >= 2) & (denom > 0),
        F.try_divide(F.covar_samp(xs, ys), denom),
    )
