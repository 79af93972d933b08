"""The dashboards' tables as they are printed: numbered lines of formatted cells.

Every table has the columns table_name, line_no, label and cells.  Cells are an array, so the days
of a cross-tab are data and never become a list of columns.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from comanda.functions.calendar import block_position
from comanda.functions.formats import fmt_brl, fmt_count_dash, fmt_int_br, fmt_pct
from comanda.functions.numeric import from_units, units
from comanda.model import DEFAULT_TAXONOMY, TOTAL_LABEL, Taxonomy
from comanda.operators.categories import summary_formatted
from comanda.operators.filters import partner_lines
from comanda.operators.partners import scorecard_formatted
from comanda.operators.targets import target_vs_actual_formatted

HEADER = "Categoria"
#: How each cross-tab prints its sums.
CROSSTABS = {
    "pivot_partner_qty": fmt_count_dash,
    "pivot_partner_net": lambda x: fmt_brl(x, dash=True),
    "pivot_category_qty": fmt_int_br,
    "pivot_category_net": fmt_int_br,
}


def _numbered(rows: DataFrame, *order: Column | str, first: int = 1) -> DataFrame:
    number = F.row_number().over(Window.partitionBy("table_name").orderBy(*order)) + (first - 1)
    return rows.select("table_name", number.alias("line_no"), "label", "cells")


def printed_crosstabs(partner_page: DataFrame, category_page: DataFrame, tax: Taxonomy = DEFAULT_TAXONOMY) -> DataFrame:
    """The daily cross-tabs of both pages, each from the lines that its page selects.

    Line 0 has the days, the last line the totals of all columns, and those between one category
    each.  A table without lines has no header either.
    """
    def tall(lines: DataFrame, page: str) -> DataFrame:
        return lines.dropna(subset=["category", "day"]).select("category", "day", F.inline(F.array(*[
            F.struct(F.lit(f"pivot_{page}_{measure}").alias("table_name"), units(measure).alias("value")) for measure in ("qty", "net")])))

    total, by_day = F.coalesce(F.sum("value"), F.lit(0)).alias("value"), F.map_from_entries(F.collect_list(F.struct("day", "value"))).alias("by_day")
    sums = tall(partner_lines(partner_page, tax), "partner").union(tall(category_page, "category")).groupBy("table_name", "category", "day").agg(total)
    body = sums.groupBy("table_name", "category").agg(by_day, total)
    foot = sums.groupBy("table_name", "day").agg(total).groupBy("table_name").agg(by_day, total).withColumn("days", F.sort_array(F.map_keys("by_day")))

    def text(value: Column) -> Column:
        return F.coalesce(*[F.when(F.col("table_name") == name, fmt(from_units(value))) for name, fmt in CROSSTABS.items()])

    cells = F.concat(F.transform("days", lambda day: text(F.coalesce(F.try_element_at("by_day", day), F.lit(0)))), F.array(text(F.col("value"))))
    header = F.concat(F.transform("days", lambda day: day.cast("string")), F.array(F.lit(TOTAL_LABEL)))
    # One row of days for each of the four tables.
    lines = [body.join(F.broadcast(foot.select("table_name", "days")), "table_name").select(
        "table_name", F.lit(1).alias("part"), F.col("category").alias("label"), cells.alias("cells"))]
    lines += [foot.select("table_name", F.lit(part).alias("part"), F.lit(label).alias("label"), of.alias("cells"))
              for part, label, of in ((0, HEADER, header), (2, TOTAL_LABEL, cells))]
    return _numbered(reduce(DataFrame.union, lines), "part", "label", first=0)


def printed_pages(partners, categories, partner_lines: DataFrame, category_lines: DataFrame, tax: Taxonomy = DEFAULT_TAXONOMY) -> DataFrame:
    """All tables of a partner page and a category page (see ``plans.pages``), with the lines their cross-tabs cover."""
    place = F.array_position(F.array(*map(F.lit, tax.partners)), F.col("label"))

    def table(rows: DataFrame, name: str, label: Column, *cells: Column | str, order: tuple = ("label",)) -> DataFrame:
        return _numbered(rows.select(F.lit(name).alias("table_name"), label.alias("label"), F.array(*cells).alias("cells"), "*"), *order)

    card = scorecard_formatted(partners.scorecard)
    block = F.struct(block_position("block").alias("at"), F.array("target_text", "actual_text", "attainment_text").alias("texts"))
    targets = target_vs_actual_formatted(partners.target_vs_actual).groupBy("category").agg(F.sort_array(F.collect_list(block)).alias("blocks"))
    targets = targets.select(F.lit("target_vs_actual").alias("table_name"), F.col("category").alias("label"), F.flatten("blocks.texts").alias("cells"))
    total = F.lit(TOTAL_LABEL)
    return reduce(DataFrame.union, [
        printed_crosstabs(partner_lines, category_lines, tax),
        table(card, "partner_scorecard", F.col("partner"), *card.columns[1:], order=(place,)),
        table(partners.addon_mix, "addon_mix", F.col("partner"), "category", fmt_brl("net"), fmt_pct("mix_pct"), order=(place, "category")),
        _numbered(targets, "label"),
        table(summary_formatted(categories.summary), "category_summary", F.col("category"), "net_text", "share_text", order=("position",)),
        table(partners.gross_total.withColumnRenamed("label", "printed"), "gross_total", total, "printed"),
        table(categories.net_service_totals, "net_service_totals", total, fmt_int_br("net"), fmt_int_br("service")),
    ])
