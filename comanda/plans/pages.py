"""The dashboard jobs: one selection in, every table of the page out.

The selection is applied to the scans first, so Catalyst pushes it into the Parquet reads.  All
tables come from two small aggregates of the selected lines: their sums per category and day,
and one profile per check.  Each output is written as its own table under ``out_dir``; the
headline table is returned.
"""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass, fields, replace

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from comanda.model import DEFAULT_TAXONOMY, EVERYTHING, Selection, Taxonomy
from comanda.operators import categories, crosstab, filters, partners, printed, targets
from comanda.operators.checks import check_profile
from comanda.sources.tables import read_check_lines, read_daily_targets


@dataclass
class PartnerPage:
    scorecard: DataFrame
    gross_total: DataFrame
    addon_mix: DataFrame
    pivot_qty: DataFrame
    pivot_net: DataFrame
    target_vs_actual: DataFrame


@dataclass
class CategoryPage:
    summary: DataFrame
    net_service_totals: DataFrame
    revenue_series: DataFrame
    pivot_qty: DataFrame
    pivot_net: DataFrame
    daily_trend: DataFrame
    weekday_sales: DataFrame


@contextmanager
def _kept(df: DataFrame) -> Iterator[DataFrame]:
    """An aggregate that several tables read, worked out once; lost blocks are computed anew."""
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield df
    finally:
        df.unpersist()


def partner_page(profile: DataFrame, sums: DataFrame, goals: DataFrame, tax: Taxonomy = DEFAULT_TAXONOMY) -> PartnerPage:
    """Every table of the partner page, from the selected lines' checks (``check_profile`` with
    add-ons) and sums (``condensed``), and the selected target rows."""
    return PartnerPage(
        scorecard=partners.scorecard_from_profile(profile, tax),
        gross_total=partners.gross_total(sums, tax),
        addon_mix=partners.addon_mix_from_profile(profile, tax),
        pivot_qty=crosstab.pivot_partner_qty(sums, tax),
        pivot_net=crosstab.pivot_partner_net(sums, tax),
        target_vs_actual=targets.target_vs_actual(sums, goals, tax),
    )


def category_page(sums: DataFrame) -> CategoryPage:
    """Every table of the category page, from the selected lines' sums (``condensed``)."""
    summary = categories.category_summary(sums)
    return CategoryPage(
        summary=summary,
        net_service_totals=categories.net_service_totals(sums),
        revenue_series=categories.category_revenue_series(summary),
        pivot_qty=crosstab.pivot_category_qty(sums),
        pivot_net=crosstab.pivot_category_net(sums),
        daily_trend=crosstab.daily_trend(sums),
        weekday_sales=crosstab.weekday_sales(sums),
    )


def _write_all(page, out_dir: str, mode: str) -> None:
    """Write every table of a page; the writes are independent Spark jobs, submitted together.

    Spark schedules concurrent jobs of one session side by side, so the
    small stages of one table fill the cores left idle by another.
    """
    def write(name: str) -> None:
        getattr(page, name).write.mode(mode).parquet(f"{out_dir.rstrip('/')}/{name}")

    names = [f.name for f in fields(page)]
    with ThreadPoolExecutor(max_workers=len(names)) as pool:
        for done in [pool.submit(write, n) for n in names]:
            done.result()


def run_partner_page(spark: SparkSession, lines_path: str, targets_path: str, out_dir: str,
                     sel: Selection = EVERYTHING, mode: str = "errorifexists") -> DataFrame:
    """Read both tables with their schemas, write every partner-page table, return the scorecard."""
    sales = filters.filter_partner_sales(read_check_lines(spark, lines_path), sel)
    goals = filters.filter_targets(read_daily_targets(spark, targets_path), sel)
    with _kept(check_profile(sales, with_addons=True)) as profile, _kept(crosstab.condensed(sales)) as sums:
        _write_all(partner_page(profile, sums, goals), out_dir, mode)
    return spark.read.parquet(f"{out_dir.rstrip('/')}/scorecard")


def run_category_page(spark: SparkSession, lines_path: str, out_dir: str,
                      sel: Selection = EVERYTHING, mode: str = "errorifexists") -> DataFrame:
    """Read the check lines with their schema, write every category-page table, return the summary."""
    sales = filters.filter_category_sales(read_check_lines(spark, lines_path), sel)
    with _kept(crosstab.condensed(sales)) as sums:
        _write_all(category_page(sums), out_dir, mode)
    return spark.read.parquet(f"{out_dir.rstrip('/')}/summary")


def print_pages(spark: SparkSession, lines_path: str, targets_path: str, out_path: str,
                sel: Selection = EVERYTHING, mode: str = "errorifexists") -> DataFrame:
    """Print all tables of both pages for one selection, write them as one table and return it.

    Days narrow the partner page only and categories the category page only, as on the dashboards;
    both pages share the sums of the lines they have in common.
    """
    lines = filters.filter_partner_sales(read_check_lines(spark, lines_path), replace(sel, days=None))
    days = filters.selection_predicate(Selection(days=sel.days))
    goals = filters.filter_targets(read_daily_targets(spark, targets_path), sel)
    with _kept(check_profile(lines.filter(days), with_addons=True)) as profile, _kept(crosstab.condensed(lines)) as sums:
        partner_sums = sums.filter(days)
        category_sums = sums.filter(filters.selection_predicate(Selection(categories=sel.categories), use_categories=True))
        tables = printed.printed_pages(partner_page(profile, partner_sums, goals), category_page(category_sums), partner_sums, category_sums)
        tables.write.mode(mode).parquet(out_path)
    return spark.read.parquet(out_path)
