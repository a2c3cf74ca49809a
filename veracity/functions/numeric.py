"""Exact rounding of ratios of integers, and small numeric helpers.

Percentages and means of integer columns are rounded half away from zero from the exact
rational value, never from a binary double, so ``1.005`` style values round as written.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _sql(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def scaled_quotient(num: Column | str, den: Column | str, places: int, scale: int = 1) -> Column:
    """``round(scale * num / den, places) * 10**places`` as an exact long, half away from zero.

    ``num`` and ``den`` are integral; null when ``den`` is 0 or null.
    """
    dec = "decimal(38,0)"
    a = _sql(num).cast(dec)
    b = _sql(den).cast(dec)
    factor = F.lit(2 * scale * 10**places).cast(dec)
    two_b = b * F.lit(2).cast(dec)
    mag = F.abs(a) * factor + b
    # floor(mag / 2b) without leaving integer arithmetic: subtract the remainder first.
    q = F.when(b > 0, ((mag - F.pmod(mag, two_b)) / two_b).cast("long"))
    return F.when(a < 0, -q).otherwise(q)


def round_ratio(num: Column | str, den: Column | str, places: int, scale: int = 1) -> Column:
    """``round(scale * num / den, places)``, half away from zero, computed in integers; a double."""
    return scaled_quotient(num, den, places, scale).cast("double") / F.lit(float(10**places))


def percent(part: Column | str, whole: Column | str, places: int = 2) -> Column:
    """``100 * part / whole`` rounded half away from zero; null when ``whole`` is 0."""
    return round_ratio(part, whole, places, scale=100)


def round_half_away(x: Column | str, places: int) -> Column:
    """Round a double half away from zero (Spark's ``round`` on doubles already does this)."""
    return F.round(_sql(x), places)


def count_if(cond: Column) -> Column:
    """Number of rows where ``cond`` is true (0 on an empty input)."""
    return F.coalesce(F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))), F.lit(0)).cast("long")


def sql_round_ratio(num: str, den: str, places: int, scale: int = 1) -> str:
    """The same exact rounding as :func:`round_ratio`, as DuckDB SQL text for reference queries."""
    factor = 2 * scale * 10**places
    a, b = f"CAST(({num}) AS HUGEINT)", f"CAST(({den}) AS HUGEINT)"
    return (
        f"(CASE WHEN {b} > 0 THEN CAST(sign({a}) * ((abs({a}) * {factor} + {b}) // (2 * {b})) AS DOUBLE)"
        f" / {float(10**places)} END)"
    )


def sql_percent(part: str, whole: str, places: int = 2) -> str:
    return sql_round_ratio(part, whole, places, scale=100)
