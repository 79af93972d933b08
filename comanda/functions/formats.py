"""Text formats of the dashboards, as native Column expressions.

Brazilian forms put '.' between thousands and ',' before decimals; the
category page prints money the US way.  Rounding is half-even throughout.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NBSP = "\u00a0"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _grouped_int(v: Column) -> Column:
    """Long value with '.' between groups of three digits."""
    return F.translate(F.format_number(v, 0), ",", ".")


def fmt_int_br(x) -> Column:
    """Half-even integer with Brazilian grouping, never ``-0``; null gives ``0``."""
    v = F.bround(_col(x).cast("double"), 0).cast("long")
    return F.coalesce(_grouped_int(v), F.lit("0"))


def fmt_count_dash(x) -> Column:
    """Truncated count with Brazilian grouping; null or exactly 0 gives ``-``."""
    d = _col(x).cast("double")
    return F.when(d.isNull() | (d == 0), F.lit("-")).otherwise(_grouped_int(d.cast("long")))


def fmt_brl(x, dash: bool = False) -> Column:
    """Brazilian currency: ``R$`` + no-break space + ``1.234,56``; ``-R$`` when negative."""
    d = F.bround(_col(x).cast("double").cast("decimal(38,10)"), 2)
    body = F.translate(F.format_number(F.abs(d), 2), ",.", ".,")
    text = F.concat(F.when(d < 0, F.lit("-")).otherwise(F.lit("")), F.lit("R$" + NBSP), body)
    if dash:
        return F.when(d.isNull() | (d == 0), F.lit("-")).otherwise(text)
    return text


def fmt_money_us(x) -> Column:
    """``R$ 1,234.56`` with a plain space; the minus sign follows the space."""
    return F.concat(F.lit("R$ "), F.format_number(_col(x).cast("double"), 2))


def fmt_pct(x) -> Column:
    """Two-decimal percentage without grouping, such as ``1234.50%``."""
    return F.concat(F.translate(F.format_number(_col(x).cast("double"), 2), ",", ""), F.lit("%"))


def fmt_pct_whole(x) -> Column:
    """Half-even whole percentage such as ``95%``; null gives ``-``."""
    v = F.bround(_col(x).cast("double"), 0).cast("long")
    return F.coalesce(F.concat(v.cast("string"), F.lit("%")), F.lit("-"))
