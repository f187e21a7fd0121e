"""Rounding, unit and formatting expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridspan.functions._util import as_col

# Unit conversions: (from, to) -> divisor.  Dividing by an exact integer keeps
# results bit-equal to the usual hand arithmetic (x / 10 is not x * 0.1).
UNIT_DIVISORS = {
    ("$/MWh", "c/kWh"): 10.0,
    ("c", "$"): 100.0,
    ("kWh", "MWh"): 1000.0,
    ("MWh", "GWh"): 1000.0,
    ("g", "kg"): 1000.0,
    ("g", "t"): 1e6,
    ("t", "kt"): 1000.0,
    ("kg", "t"): 1000.0,
}


def nan_to_null(c) -> Column:
    """NaN becomes null (Spark orders NaN above every number)."""
    x = as_col(c)
    return F.nanvl(x, F.lit(None).cast("double"))


def round_half_even(c, digits: int) -> Column:
    """Scale, round half to even, unscale: the rounding NumPy applies."""
    scale = float(10**digits)
    return F.rint(as_col(c) * F.lit(scale)) / F.lit(scale)


def floor_zero(c) -> Column:
    """Negative values become 0; null stays null."""
    x = as_col(c)
    return F.when(x < 0, F.lit(0.0)).otherwise(x)


def row_mean(*cols) -> Column:
    """Mean across columns, skipping nulls; null when all are null."""
    xs = [as_col(c) for c in cols]
    total = sum((F.coalesce(x, F.lit(0.0)) for x in xs[1:]), F.coalesce(xs[0], F.lit(0.0)))
    n = sum((x.isNotNull().cast("int") for x in xs[1:]), xs[0].isNotNull().cast("int"))
    return F.try_divide(total, n.cast("double"))


def convert_units(c, src: str, dst: str) -> Column:
    """Convert between the units the feeds use, e.g. $/MWh to c/kWh."""
    if (src, dst) in UNIT_DIVISORS:
        return as_col(c) / F.lit(UNIT_DIVISORS[(src, dst)])
    if (dst, src) in UNIT_DIVISORS:
        return as_col(c) * F.lit(UNIT_DIVISORS[(dst, src)])
    raise ValueError(f"no conversion from {src} to {dst}")


def format_measure(c, digits: int, prefix: str = "", suffix: str = "") -> Column:
    """Report text: thousands separators, fixed decimals, prefix and suffix.

    ``format_number`` rounds the exact binary value half to even.
    """
    return F.concat(F.lit(prefix), F.format_number(as_col(c), digits), F.lit(suffix))
