"""Calendar expressions: month and weekday names, date parsing, day blocks."""

from __future__ import annotations

import re
from typing import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from comanda.model import DAY_BLOCKS, MONTHS, OTHER_BLOCK, WEEKDAYS

# 'yyyy-mm-dd', optionally followed by a valid ' HH:MM:SS'.
_ISO_DATE_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_name(month) -> Column:
    """Portuguese name of a month number 1-12; null for anything else."""
    m = _col(month)
    names = F.array(*[F.lit(n) for n in MONTHS])
    return F.when(m.between(1, 12), F.get(names, m - 1))


def month_number(name) -> Column:
    """Month number whose Portuguese name equals ``name`` exactly, else null."""
    n = _col(name)
    names = F.array(*[F.lit(x) for x in MONTHS])
    pos = F.array_position(names, n)
    return F.when(pos > 0, pos.cast("int"))


def month_numbers(names) -> list[int]:
    """Month numbers of the given names (exact match); unknown names drop out."""
    return [MONTHS.index(n) + 1 for n in names if n in MONTHS]


def parse_date(text) -> Column:
    """Read ``yyyy-mm-dd`` or ``yyyy-mm-dd HH:MM:SS`` as a date; anything else is null.

    Never fails: impossible dates and other layouts give null.
    """
    t = _col(text)
    return F.when(t.rlike(_ISO_DATE_TIME), F.substring(t, 1, 10).try_cast("date"))


#: What each field of a date format looks like.  Months and weekdays are English short names.
_FIELDS = {
    "yyyy": "([0-9]{4})", "MM": "([0-9]{2})", "dd": "([0-9]{2})", "HH": "(?:[01][0-9]|2[0-3])", "mm": "[0-5][0-9]", "ss": "[0-5][0-9]",
    "MMM": "(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)", "EEE": "(?:Mon|Tue|Wed|Thu|Fri|Sat|Sun)",
}


def parse_date_as(text, formats: Sequence[str]) -> Column:
    """Read a text in the first of ``formats`` that fits all of it: a struct of ``format`` and ``date``, or null.

    Formats are made of yyyy, MM or MMM, dd, HH, mm, ss and EEE; anything else stands for itself.
    Digits are as many as letters, nothing is trimmed, and a date or time that can't be fits no
    format.  A weekday need not be that of the date.  No text makes it fail.
    """
    def read(fmt: str) -> Column:
        parts = re.split("(yyyy|MMM|MM|dd|HH|mm|ss|EEE)", fmt)
        pattern = "^" + "".join(_FIELDS.get(p) or re.escape(p) for p in parts) + r"\z"
        order = [p for p in parts if p in ("yyyy", "MMM", "MM", "dd")]
        if sorted(order) not in (["MM", "dd", "yyyy"], ["MMM", "dd", "yyyy"]):
            raise ValueError(f"not a format of a year, a month and a day: {fmt!r}")
        field = {p: F.regexp_extract(_col(text), pattern, i) for i, p in enumerate(order, 1)}
        months = _FIELDS["MMM"].strip("()").split("|")
        month = field["MM"] if "MM" in field else F.lpad(
            F.array_position(F.array(*map(F.lit, months)), field["MMM"]).cast("string"), 2, "0")
        date = F.concat_ws("-", field["yyyy"], month, field["dd"]).try_cast("date")
        return F.when(date.isNotNull(), F.struct(F.lit(fmt).alias("format"), date.alias("date")))

    return F.coalesce(*map(read, formats))


def calendar_date(year="year", month="month", day="day") -> Column:
    """The date that three numbers form; null if one is missing or there is no such day."""
    # Numbers all the way: a text that is written and parsed again costs far more on every row.
    first = F.when(_col(year).between(1, 9999) & _col(month).between(1, 12), F.make_date(_col(year), _col(month), F.lit(1)))
    return F.when(_col(day).between(1, F.dayofmonth(F.last_day(first))), F.date_add(first, _col(day) - 1))


def weekday_no(date) -> Column:
    """0 for Monday ... 6 for Sunday."""
    return F.weekday(_col(date))


def weekday_label(no) -> Column:
    """Portuguese weekday name of a weekday number (0 Monday ... 6 Sunday)."""
    names = F.array(*[F.lit(n) for n in WEEKDAYS])
    return F.get(names, _col(no))


def weekday_name(date) -> Column:
    """Portuguese weekday name of a date; null when the date is null."""
    return weekday_label(F.weekday(_col(date)))


def day_block(day) -> Column:
    """Target block label of a day of month; ``Outro`` for any other day or null."""
    d = _col(day)
    expr = None
    for label, lo, hi in DAY_BLOCKS:
        cond = d.between(lo, hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(OTHER_BLOCK))


def block_position(block) -> Column:
    """1-based position of a block label in calendar order; 5 for the total."""
    labels = F.array(*[F.lit(label) for label, _, _ in DAY_BLOCKS] + [F.lit("Total")])
    return F.array_position(labels, _col(block)).cast("int")
