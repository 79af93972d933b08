"""Vocabularies, schemas and the selection/taxonomy parameters.

The vocabularies are the fixed labels the dashboards use.  They are plain
data: callers may pass other lists wherever a function takes a ``Taxonomy``.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import types as T

# Sales partners, in display order.
PARTNERS = ("Venda própria", "Laçador", "Tche", "Prime")
# Add-on categories, in display order.
ADDONS = ("Bebidas", "Souvenir", "Cozinha", "Extras")
# Portuguese month names, January to December.
MONTHS = (
    "Janeiro", "Fevereiro", "Março", "Abril", "Maio", "Junho",
    "Julho", "Agosto", "Setembro", "Outubro", "Novembro", "Dezembro",
)
# Portuguese weekday names, Monday to Sunday.
WEEKDAYS = (
    "Segunda-feira", "Terça-feira", "Quarta-feira", "Quinta-feira",
    "Sexta-feira", "Sábado", "Domingo",
)
# Day-of-month blocks used by the target sheet: (label, first day, last day).
DAY_BLOCKS = (("1 a 8", 1, 8), ("9 a 15", 9, 15), ("16 a 23", 16, 23), ("24 a 31", 24, 31))
# Bucket for days outside every block, null included.
OTHER_BLOCK = "Outro"
# Selection wildcard: anywhere in a list it turns that filter off.
WILDCARD = "Todos"
# Label of margins and total rows.
TOTAL_LABEL = "Total"

MONEY = T.DecimalType(18, 4)

CHECK_LINES_SCHEMA = T.StructType([
    T.StructField("check_id", T.StringType()),
    T.StructField("company", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("date_text", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("qty", T.DoubleType()),
    T.StructField("net", T.DoubleType()),
    T.StructField("service", T.DoubleType()),
])

DAILY_TARGETS_SCHEMA = T.StructType([
    T.StructField("company", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month_name", T.StringType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("category", T.StringType()),
    T.StructField("target", T.StringType()),
])

SALES_FEED_SCHEMA = T.StructType([
    T.StructField("feed_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

# Columns that identify a check-day group in the feed and the snapshot.
GROUP_KEY = ("company", "check_id", "year", "month", "day")


@dataclass(frozen=True)
class Taxonomy:
    """Which categories are partners and which are add-ons."""

    partners: Sequence[str] = PARTNERS
    addons: Sequence[str] = ADDONS

    @property
    def listed(self) -> tuple[str, ...]:
        return tuple(self.partners) + tuple(self.addons)


@dataclass(frozen=True)
class Selection:
    """Dashboard selection: one value list per dimension.

    ``None`` or a list containing ``WILDCARD`` turns a dimension off; an empty
    list selects nothing.  Months are Portuguese names.
    """

    companies: Sequence[str] | None = None
    years: Sequence[int] | None = None
    months: Sequence[str] | None = None
    days: Sequence[int] | None = None
    categories: Sequence[str] | None = None

    @staticmethod
    def active(values) -> bool:
        return values is not None and WILDCARD not in list(values)


DEFAULT_TAXONOMY = Taxonomy()
EVERYTHING = Selection()
