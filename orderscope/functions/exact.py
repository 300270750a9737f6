"""Exact rounding of ratios and means.

Reports round rates and means half away from zero.  Rounding a double is not
exact (23/160 as a percentage is 14.375, which a double stores as 14.37499...),
so every rounded figure is computed from an integer numerator and denominator:

    sign(n) * floor((2*|n|*10^p + d) / (2*d)) / 10^p

with the floor taken as an exact integer division in ``decimal(38,0)``.
Money and days are held in hundredths so their means have integer numerators.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT = "decimal(38,0)"


def _int_div(a: Column, b: Column) -> Column:
    """Floor division of two non-negative integer decimals, exact."""
    return ((a - a % b) / b).cast(_INT)


def round_ratio(num: Column, den: Column, places: int) -> Column:
    """``num / den`` rounded half away from zero to ``places`` decimals.

    ``num`` and ``den`` must hold integer values.  The result is
    ``decimal(18, places)``, or wider where that would leave fewer than 16
    digits before the point; NULL when either side is NULL or ``den`` is 0.
    """
    n = num.cast(_INT)
    d = den.cast(_INT)
    scale = F.lit(10**places).cast(_INT)
    magnitude = _int_div(F.abs(n) * F.lit(2).cast(_INT) * scale + d, d * F.lit(2).cast(_INT))
    sign = F.when(n < 0, F.lit(-1)).otherwise(F.lit(1)).cast(_INT)
    value = ((sign * magnitude) / scale).cast(f"decimal({max(18, 16 + places)},{places})")
    return F.when(d != 0, value)


def rounded_mean(col: Column | str, places: int, scale: int = 0) -> Column:
    """Aggregate: mean of the non-NULL values, rounded exactly.

    ``scale`` is the number of decimals the values carry (2 for money and
    days), so that ``value * 10^scale`` is an integer.
    """
    c = F.col(col) if isinstance(col, str) else col
    factor = 10**scale
    num = F.sum(c.cast(f"decimal(38,{scale})") * F.lit(factor))
    den = F.count(c) * F.lit(factor)
    return round_ratio(num, den, places)


def rounded_pct(hits: Column, total: Column, places: int = 2) -> Column:
    """``100 * hits / total`` rounded exactly (hits and total are counts)."""
    return round_ratio(hits * F.lit(100), total, places)


def late_pct(flag: str = "is_late", places: int = 2) -> Column:
    """Aggregate: percentage of rows whose ``flag`` is 1, over all rows."""
    return rounded_pct(F.count_if(F.col(flag) == 1), F.count(F.lit(1)), places)


def flag_pct(flag: str, places: int = 2) -> Column:
    """Aggregate: percentage of 1s among the non-NULL values of ``flag``."""
    return rounded_pct(F.count_if(F.col(flag) == 1), F.count(F.col(flag)), places)


def share(hits: Column, total: Column) -> Column:
    """Unrounded ``hits / total`` as a double; NULL when ``total`` is 0."""
    return F.try_divide(hits.cast("double"), total.cast("double"))


def rate(flag: str = "is_late") -> Column:
    """Aggregate: share of all rows whose ``flag`` is 1 (unrounded)."""
    return share(F.count_if(F.col(flag) == 1), F.count(F.lit(1)))


def rate_of_known(flag: str) -> Column:
    """Aggregate: share of 1s among the non-NULL values of ``flag``."""
    return share(F.count_if(F.col(flag) == 1), F.count(F.col(flag)))


def mean(col: str | Column) -> Column:
    """Aggregate: unrounded mean of the non-NULL values as a double.

    Decimals are summed exactly and divided once, so the value does not depend
    on the order in which partitions are combined.
    """
    c = F.col(col) if isinstance(col, str) else col
    return share(F.sum(c), F.count(c))
