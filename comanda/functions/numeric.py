"""Numeric expressions: exact sums, guarded ratios, lenient number parsing, bands."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from comanda.model import MONEY

_PLAIN_NUMBER = r"^-?[0-9]+(\.[0-9]+)?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Amounts are summed as exact integers of 1/10000 (all inputs have at most
# four decimals): long sums stay in Spark's fast, code-generated hash
# aggregate, where decimal sums would widen past 18 digits and fall back to
# arbitrary-precision arithmetic.  They turn back into numbers only on the
# small aggregated results.
SCALE = 10000
_EXACT_DOUBLE = 2 ** 53


def money(c) -> Column:
    """An amount as ``decimal(18,4)``."""
    return _col(c).cast(MONEY)


def units(c) -> Column:
    """An amount in exact integer units of 1/10000."""
    return F.rint(_col(c).cast("double") * F.lit(float(SCALE))).cast("long")


def sum_units(c) -> Column:
    """Exact sum of an amount, in units, skipping nulls; 0 when nothing is summed."""
    return F.coalesce(F.sum(units(c)), F.lit(0).cast("long"))


def sum0(c) -> Column:
    """Sum of an already summed column (units), skipping nulls; 0 when nothing is summed."""
    return F.coalesce(F.sum(_col(c)), F.lit(0).cast("long"))


def from_units(c) -> Column:
    """Units back to the nearest double of the exact amount."""
    u = _col(c)
    exact = (u.cast("decimal(38,0)") / F.lit(SCALE)).cast("double")
    return F.when(F.abs(u) < F.lit(_EXACT_DOUBLE), u.cast("double") / F.lit(float(SCALE))).otherwise(exact)


def units_to_money(c) -> Column:
    """Units as an exact ``decimal(38,4)``."""
    return (_col(c).cast("decimal(38,0)") / F.lit(SCALE)).cast("decimal(38,4)")


def as_double(c) -> Column:
    return _col(c).cast("double")


def guarded_ratio(num, den, scale: float = 1.0, guard=None) -> Column:
    """``num / den * scale`` when ``guard`` (default ``den``) is > 0, else 0.

    A zero denominator under a positive guard gives null instead of infinity.
    """
    n, d = as_double(num), as_double(den)
    g = as_double(den if guard is None else guard)
    ratio = F.try_divide(n, d)
    if scale != 1.0:
        ratio = ratio * F.lit(float(scale))
    return F.when(g > 0, F.when(d != 0, ratio)).otherwise(F.lit(0.0))


def attainment_pct(actual, target, no_targets=None) -> Column:
    """``actual / target * 100``; 0 for 0/0 or when no target exists; null for x/0."""
    a, t = as_double(actual), as_double(target)
    expr = F.when((t == 0) & (a == 0), F.lit(0.0)).when(t == 0, F.lit(None).cast("double"))
    if no_targets is not None:
        expr = F.when(_col(no_targets), F.lit(0.0)).when((t == 0) & (a == 0), F.lit(0.0)).when(
            t == 0, F.lit(None).cast("double"))
    return expr.otherwise(F.try_divide(a, t) * F.lit(100.0))


def parse_plain_number(text, default=0) -> Column:
    """Read text that is an optional minus, digits and optional point-decimals.

    Anything else (empty, null, ``n/d``, ``-``, ``118,2``) gives ``default``.
    """
    t = _col(text)
    value = F.when(t.rlike(_PLAIN_NUMBER), t.try_cast(MONEY))
    return value if default is None else F.coalesce(value, F.lit(default).cast(MONEY))


def attainment_band(pct, green: float = 100, orange: float = 95) -> Column:
    """Colour band of a percentage after half-even rounding to an integer."""
    r = F.bround(as_double(pct), 0)
    return F.when(r >= green, "green").when(r >= orange, "orange").when(r.isNotNull(), "red")


def parse_money(text) -> Column:
    """Read US-style money text such as ``R$ 1,234.50`` into ``decimal(18,2)``."""
    stripped = F.regexp_replace(_col(text), r"[R$ ,]", "")
    return stripped.try_cast("decimal(18,2)")


def parse_pct(text) -> Column:
    """Read ``95%`` or ``95,5%``; text without ``%`` or junk gives null."""
    t = _col(text)
    cleaned = F.replace(F.replace(t, F.lit(","), F.lit(".")), F.lit("%"), F.lit(""))
    number = F.when(cleaned.rlike(r"^\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)\s*\z"), cleaned.try_cast("double"))
    return F.when(t.contains("%"), number)
