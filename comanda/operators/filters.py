"""Row filters of the two dashboards.

A ``Selection`` becomes one boolean Column.  Month names are turned into
month numbers on the driver (a fixed list of twelve), so the predicate lands
on the stored ``month`` column and reaches the Parquet scan.
"""

from __future__ import annotations

import datetime as _dt
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comanda.functions.calendar import month_numbers
from comanda.model import DEFAULT_TAXONOMY, Selection, Taxonomy


def _isin(column: str, values: Sequence) -> Column:
    values = list(values)
    if not values:
        return F.lit(False)
    return F.col(column).isin(values)


def selection_predicate(sel: Selection, *, month_by_name: bool = False, use_days: bool = True,
                        use_categories: bool = False) -> Column:
    """AND of the active dimensions of a selection; ``lit(True)`` when none is active.

    Lines with a null in a filtered column drop out, as ``isin`` never holds
    for null.
    """
    parts: list[Column] = []
    if Selection.active(sel.companies):
        parts.append(_isin("company", sel.companies))
    if Selection.active(sel.years):
        parts.append(_isin("year", [int(y) for y in sel.years]))
    if Selection.active(sel.months):
        if month_by_name:
            parts.append(_isin("month_name", sel.months))
        else:
            parts.append(_isin("month", month_numbers(sel.months)))
    if use_days and Selection.active(sel.days):
        parts.append(_isin("day", [int(d) for d in sel.days]))
    if use_categories and Selection.active(sel.categories):
        parts.append(_isin("category", sel.categories))
    pred = F.lit(True)
    for p in parts:
        pred = pred & p
    return pred


def filter_partner_sales(sales: DataFrame, sel: Selection) -> DataFrame:
    """Partner page: companies, years, month names and days."""
    return sales.filter(selection_predicate(sel, use_days=True))


def filter_category_sales(sales: DataFrame, sel: Selection) -> DataFrame:
    """Category page: companies, years, month names and categories; no day filter."""
    return sales.filter(selection_predicate(sel, use_days=False, use_categories=True))


def filter_targets(targets: DataFrame, sel: Selection) -> DataFrame:
    """The partner page's selection on target sheet rows, months matched by name."""
    return targets.filter(selection_predicate(sel, month_by_name=True, use_days=True))


def filter_current_period(sales: DataFrame, as_of: _dt.date | str | None = None) -> DataFrame:
    """Lines of the year and month of ``as_of`` (today when absent)."""
    d = F.current_date() if as_of is None else F.lit(as_of).cast("date")
    return sales.filter((F.col("year") == F.year(d)) & (F.col("month") == F.month(d)))


def filter_category_group(df: DataFrame, categories: Sequence[str] | None = None) -> DataFrame:
    """Lines whose category equals one of ``categories`` exactly.

    Defaults to the partners and add-ons together.
    """
    cats = list(DEFAULT_TAXONOMY.listed if categories is None else categories)
    return df.filter(_isin("category", cats))


def partner_lines(df: DataFrame, tax: Taxonomy = DEFAULT_TAXONOMY) -> DataFrame:
    """Lines whose category is exactly a partner."""
    return filter_category_group(df, tax.partners)


# Reference SQL (DuckDB dialect) of the default selections used by the
# ready-made jobs in ``comanda.jobs``.
FILTER_PARTNER_SALES_SQL = "SELECT * FROM check_lines WHERE year IN (2024, 2025) AND month = 3"
FILTER_CATEGORY_SALES_SQL = (
    "SELECT * FROM check_lines WHERE year IN (2025) AND category IN ('Bebidas', 'Laçador')")
FILTER_TARGETS_SQL = "SELECT * FROM daily_targets WHERE year IN (2026) AND month_name IN ('Janeiro')"
FILTER_CURRENT_PERIOD_SQL = "SELECT * FROM check_lines WHERE year = 2025 AND month = 3"
FILTER_CATEGORY_GROUP_SQL = """
SELECT * FROM check_lines
WHERE category IN ('Venda própria', 'Laçador', 'Tche', 'Prime', 'Bebidas', 'Souvenir', 'Cozinha', 'Extras')
"""
