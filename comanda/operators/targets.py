"""Guest targets against actual guests per partner and block of days.

Both sides are aggregated to (category, block) before they meet, so the
join is between two small aggregates and never multiplies target rows.  The
same functions take optional group keys (company, year, month) to compute
every period at once.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comanda.functions.calendar import day_block, month_number
from comanda.functions.formats import fmt_count_dash, fmt_pct_whole
from comanda.functions.numeric import (
    attainment_band, attainment_pct, from_units, parse_plain_number, sum_units,
)
from comanda.model import DAY_BLOCKS, DEFAULT_TAXONOMY, OTHER_BLOCK, TOTAL_LABEL, Taxonomy

_GROUP = "_group"


def typed_targets(targets: DataFrame) -> DataFrame:
    """Target sheet rows typed: month number from the exact name, unreadable targets 0."""
    return targets.select(
        "company", "year", "month_name",
        month_number("month_name").alias("month"),
        "day", "category",
        parse_plain_number("target", default=0).alias("target"),
    )


def block_targets(targets: DataFrame, tax: Taxonomy = DEFAULT_TAXONOMY,
                  keys: Sequence[str] = ()) -> DataFrame:
    """Partner targets summed per block of days, ``Outro`` included; repeats add up."""
    t = typed_targets(targets).filter(F.col("category").isin(list(tax.partners)))
    if keys:
        t = t.dropna(subset=list(keys))
    return t.groupBy(*keys, "category", day_block("day").alias("block")).agg(
        sum_units("target").alias("target"))


def block_actuals(lines: DataFrame, tax: Taxonomy = DEFAULT_TAXONOMY,
                  keys: Sequence[str] = ()) -> DataFrame:
    """Partner guests summed per block of days, ``Outro`` included."""
    a = lines.filter(F.col("category").isin(list(tax.partners)))
    if keys:
        a = a.dropna(subset=list(keys))
    return a.groupBy(*keys, "category", day_block("day").alias("block")).agg(
        sum_units("qty").alias("actual"))


def _block_slots(with_total: bool):
    """The fixed block rows (label, position), optionally with the total as position 5."""
    slots = [(label, i + 1) for i, (label, _, _) in enumerate(DAY_BLOCKS)]
    if with_total:
        slots.append((TOTAL_LABEL, len(slots) + 1))
    return F.array(*[F.struct(F.lit(label).alias("block"), F.lit(pos).alias("position"))
                     for label, pos in slots])


def _fill_blocks(per_category: DataFrame, keep, with_total: bool = False) -> DataFrame:
    """One row per category and block slot, read off the category's ``cells`` map."""
    slots = per_category.select(*keep, "cells", *(["total_target", "total_actual"] if with_total else []),
                                F.inline(_block_slots(with_total)))
    cell = F.try_element_at("cells", F.col("block"))
    is_total = F.col("block") == F.lit(TOTAL_LABEL)
    target = F.coalesce(F.when(is_total, F.col("total_target")) if with_total else F.lit(None),
                        cell.getField("target"), F.lit(0)).cast("long")
    actual = F.coalesce(F.when(is_total, F.col("total_actual")) if with_total else F.lit(None),
                        cell.getField("actual"), F.lit(0)).cast("long")
    return slots.select(*keep, "block", "position", target.alias("target"), actual.alias("actual"))


def complete_day_blocks(block_sums: DataFrame, value: str = "actual") -> DataFrame:
    """Every category gets the four blocks, zero-filled; ``Outro`` is dropped.

    A category seen only in ``Outro`` keeps a row of zeros.  Each category's
    few block sums are gathered into a map and the four slots are read off
    it, so the source aggregate is used once.
    """
    per_cat = block_sums.groupBy("category").agg(
        F.map_from_entries(F.collect_list(F.struct(
            F.col("block"), F.struct(F.col(value).alias("target"), F.col(value).alias("actual"))))).alias("cells"))
    filled = _fill_blocks(per_cat, ["category"])
    return filled.select("category", "block", "position", from_units("actual").alias("value"))


def _aligned_units(bt: DataFrame, ba: DataFrame, keys: Sequence[str], with_total: bool) -> DataFrame:
    """Targets and actuals (in units) per group, category and block slot.

    The two block aggregates meet in one full outer join.  Windows over that
    small result decide which categories appear: those with a target row
    (even one only in ``Outro``), or, in a group without any target row,
    those with actuals (flagged ``no_targets``).
    """
    if not keys:
        bt, ba = bt.withColumn(_GROUP, F.lit(0)), ba.withColumn(_GROUP, F.lit(0))
    k = list(keys) or [_GROUP]
    joined = bt.join(ba, k + ["category", "block"], "full")
    has_target = F.col("target").isNotNull()
    framed = (joined
              .withColumn("group_has_targets", F.max(has_target).over(Window.partitionBy(*k)))
              .withColumn("category_has_targets", F.max(has_target).over(Window.partitionBy(*k, "category"))))
    kept = framed.filter(F.col("category_has_targets") | ~F.col("group_has_targets"))
    in_blocks = F.col("block") != F.lit(OTHER_BLOCK)
    per_cat = kept.groupBy(*k, "category", (~F.col("group_has_targets")).alias("no_targets")).agg(
        F.map_from_entries(F.collect_list(F.struct(
            "block", F.struct(F.col("target"), F.col("actual"))))).alias("cells"),
        F.coalesce(F.sum(F.when(in_blocks, F.col("target"))), F.lit(0)).alias("total_target"),
        F.coalesce(F.sum(F.when(in_blocks, F.col("actual"))), F.lit(0)).alias("total_actual"))
    filled = _fill_blocks(per_cat, k + ["category", "no_targets"], with_total)
    cols = [c for c in k if c != _GROUP]
    return filled.select(*cols, "category", "block", "position", "target", "actual", "no_targets")


def align_target_actual(bt: DataFrame, ba: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Targets and actuals side by side per category and block (amounts in units).

    The categories are those with a target row; a group without any target
    row takes the categories of its actuals and is flagged ``no_targets``.
    """
    return _aligned_units(bt, ba, keys, with_total=False)


def _aligned(lines: DataFrame, targets: DataFrame, tax: Taxonomy, keys: Sequence[str],
             with_total: bool = False) -> DataFrame:
    return _aligned_units(block_targets(targets, tax, keys), block_actuals(lines, tax, keys), keys, with_total)


def _scored(aligned: DataFrame, keys: Sequence[str]) -> DataFrame:
    rows = aligned.select(
        *keys, "category", "block", F.col("position").cast("int").alias("position"), "no_targets",
        from_units("target").alias("target"), from_units("actual").alias("actual"))
    pct = attainment_pct("actual", "target", "no_targets")
    return rows.select(*keys, "category", "block", "position", "target", "actual",
                       pct.alias("attainment_pct"), attainment_band(pct).alias("band"))


def attainment_total(lines: DataFrame, targets: DataFrame, tax: Taxonomy = DEFAULT_TAXONOMY,
                     keys: Sequence[str] = ()) -> DataFrame:
    """Per category: the four blocks added up, then divided (a ratio of sums)."""
    totals = _scored(_aligned(lines, targets, tax, keys, with_total=True), keys)
    return totals.filter(F.col("block") == TOTAL_LABEL).select(
        *keys, "category", "target", "actual", "attainment_pct")


def block_attainment(aligned: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    pct = attainment_pct(from_units("actual"), from_units("target"), "no_targets")
    return aligned.select(*keys, "category", "block", pct.alias("attainment_pct"))


def target_vs_actual(lines: DataFrame, targets: DataFrame, tax: Taxonomy = DEFAULT_TAXONOMY,
                     keys: Sequence[str] = ()) -> DataFrame:
    """Four blocks and a total per partner: target, actual, attainment and colour band."""
    return _scored(_aligned(lines, targets, tax, keys, with_total=True), keys)


def target_coverage(targets: DataFrame, tax: Taxonomy = DEFAULT_TAXONOMY) -> DataFrame:
    """Calendar days and partners of every sheet month that have no target row.

    The months are the (company, year, month) of the sheet's rows, month
    matched by its exact name; each gets its calendar days times the
    partners, and the pairs with a target row (any value, for that exact
    company, day and partner) drop out.  Sundays are listed too, flagged by
    ``weekday_no`` 6, since a sheet may leave them out on purpose.
    """
    typed = typed_targets(targets)
    month_start = F.make_date("year", "month", F.lit(1))
    periods = (typed.filter(F.col("company").isNotNull() & F.col("year").between(1, 9999)
                            & F.col("month").isNotNull())
               .select("company", "year", "month").distinct())
    partners = F.array(*[F.lit(p) for p in tax.partners])
    grid = periods.select(
        "company", "year", "month",
        F.explode(F.sequence(month_start, F.last_day(month_start))).alias("sale_day"),
    ).select("company", "year", "month", F.dayofmonth("sale_day").alias("day"),
             F.weekday("sale_day").alias("weekday_no"), F.explode(partners).alias("partner"))
    present = typed.filter(F.col("category").isin(list(tax.partners))).select(
        "company", "year", "month", "day", F.col("category").alias("partner"))
    return grid.join(present, ["company", "year", "month", "day", "partner"], "left_anti").select(
        "company", "year", "month", F.col("day").cast("int").alias("day"), "partner",
        F.col("weekday_no").cast("int").alias("weekday_no"))


def target_vs_actual_wide(report: DataFrame) -> DataFrame:
    """One row per partner with ``<block>_<measure>`` columns: five blocks times target, actual, attainment."""
    labels = [label for label, _, _ in DAY_BLOCKS] + [TOTAL_LABEL]
    return report.groupBy("category").pivot("block", labels).agg(
        F.first("target").alias("target"), F.first("actual").alias("actual"),
        F.first("attainment_pct").alias("attainment_pct"))


def target_vs_actual_formatted(report: DataFrame) -> DataFrame:
    """The attainment table as printed: truncated counts and whole percentages."""
    return report.select(
        "category", "block",
        fmt_count_dash("target").alias("target_text"),
        fmt_count_dash("actual").alias("actual_text"),
        fmt_pct_whole("attainment_pct").alias("attainment_text"),
        "band")


def target_attainment_by_period(lines: DataFrame, targets: DataFrame,
                                tax: Taxonomy = DEFAULT_TAXONOMY) -> DataFrame:
    """Target against actual for every (company, year, month) at once.

    Targets take their month number from the exact month name; rows with a
    null company, year or month drop out of both sides.
    """
    return target_vs_actual(lines, targets, tax, keys=("company", "year", "month"))


# Reference SQL (DuckDB dialect) over the views ``check_lines`` and ``daily_targets``.
_PARTNERS_SQL = "('Venda própria', 'Laçador', 'Tche', 'Prime')"
_BLOCK_SQL = """CASE WHEN day BETWEEN 1 AND 8 THEN '1 a 8' WHEN day BETWEEN 9 AND 15 THEN '9 a 15'
     WHEN day BETWEEN 16 AND 23 THEN '16 a 23' WHEN day BETWEEN 24 AND 31 THEN '24 a 31'
     ELSE 'Outro' END"""
_TARGET_SQL = """coalesce(CASE WHEN regexp_full_match(target, '-?[0-9]+(\\.[0-9]+)?')
     THEN TRY_CAST(target AS DECIMAL(18,4)) END, 0)"""
_MONTH_SQL = """CASE month_name WHEN 'Janeiro' THEN 1 WHEN 'Fevereiro' THEN 2 WHEN 'Março' THEN 3
     WHEN 'Abril' THEN 4 WHEN 'Maio' THEN 5 WHEN 'Junho' THEN 6 WHEN 'Julho' THEN 7
     WHEN 'Agosto' THEN 8 WHEN 'Setembro' THEN 9 WHEN 'Outubro' THEN 10
     WHEN 'Novembro' THEN 11 WHEN 'Dezembro' THEN 12 END"""

TARGETS_LOAD_SQL = f"""
SELECT company, year, month_name, CAST({_MONTH_SQL} AS INT) AS month, day, category,
       CAST({_TARGET_SQL} AS DECIMAL(18,4)) AS target
FROM daily_targets
"""

BLOCK_TARGETS_SQL = f"""
SELECT category, {_BLOCK_SQL} AS block, CAST(sum({_TARGET_SQL}) AS DOUBLE) AS target
FROM daily_targets WHERE category IN {_PARTNERS_SQL} GROUP BY 1, 2
"""

BLOCK_ACTUALS_SQL = f"""
SELECT category, {_BLOCK_SQL} AS block,
       CAST(coalesce(sum(CAST(qty AS DECIMAL(18,4))), 0) AS DOUBLE) AS actual
FROM check_lines WHERE category IN {_PARTNERS_SQL} GROUP BY 1, 2
"""

_BLOCKS_SQL = "blocks(block, position) AS (VALUES ('1 a 8', 1), ('9 a 15', 2), ('16 a 23', 3), ('24 a 31', 4))"

COMPLETE_DAY_BLOCKS_SQL = f"""
WITH ba AS ({BLOCK_ACTUALS_SQL}), {_BLOCKS_SQL}
SELECT c.category, b.block, b.position, coalesce(ba.actual, 0) AS value
FROM (SELECT DISTINCT category FROM ba) c CROSS JOIN blocks b
LEFT JOIN ba ON ba.category = c.category AND ba.block = b.block
"""


def _aligned_sql(keys: Sequence[str]) -> str:
    k = list(keys) or ["g"]
    kl = ", ".join(k)
    t_keys = ", ".join(keys) + ", " if keys else "0 AS g, "
    notnull = " AND ".join(f"{c} IS NOT NULL" for c in keys) if keys else "true"

    def on(a: str, b: str) -> str:
        return " AND ".join(f"{a}.{c} = {b}.{c}" for c in k)

    return f"""
t AS (
    SELECT {t_keys} category, {_BLOCK_SQL} AS block, {_TARGET_SQL} AS target
    FROM (SELECT *, {_MONTH_SQL} AS month FROM daily_targets) x
    WHERE category IN {_PARTNERS_SQL} AND {notnull}),
bt AS (SELECT {kl}, category, block, sum(target) AS target FROM t GROUP BY ALL),
ba AS (
    SELECT {t_keys} category, {_BLOCK_SQL} AS block,
           coalesce(sum(CAST(qty AS DECIMAL(18,4))), 0) AS actual
    FROM check_lines WHERE category IN {_PARTNERS_SQL} AND {notnull} GROUP BY ALL),
tc AS (SELECT DISTINCT {kl}, category FROM bt),
tg AS (SELECT DISTINCT {kl} FROM tc),
ac AS (SELECT DISTINCT {kl}, category FROM ba),
cats AS (
    SELECT {kl}, category, false AS no_targets FROM tc
    UNION ALL
    SELECT {kl}, category, true FROM ac WHERE NOT EXISTS (SELECT 1 FROM tg WHERE {on('tg', 'ac')})),
{_BLOCKS_SQL},
aligned AS (
    SELECT {', '.join('c.' + c for c in k)}, c.category, b.block, b.position,
           coalesce(bt.target, 0) AS target, coalesce(ba.actual, 0) AS actual, c.no_targets
    FROM cats c CROSS JOIN blocks b
    LEFT JOIN bt ON {on('bt', 'c')} AND bt.category = c.category AND bt.block = b.block
    LEFT JOIN ba ON {on('ba', 'c')} AND ba.category = c.category AND ba.block = b.block)"""


_PCT_SQL = """CASE WHEN no_targets THEN 0 WHEN target = 0 AND actual = 0 THEN 0 WHEN target = 0 THEN NULL
          ELSE CAST(actual AS DOUBLE) / CAST(target AS DOUBLE) * 100 END"""
_BAND_SQL = """CASE WHEN pct IS NULL THEN NULL WHEN round_even(pct, 0) >= 100 THEN 'green'
          WHEN round_even(pct, 0) >= 95 THEN 'orange' ELSE 'red' END"""


def attainment_sql(keys: Sequence[str] = ()) -> str:
    """Reference SQL of the attainment table, optionally per group keys."""
    k = list(keys) or ["g"]
    kl = ", ".join(k)
    out = ", ".join(keys) + ", " if keys else ""
    return f"""
WITH {_aligned_sql(keys)},
report AS (
    SELECT {kl}, category, block, position, target, actual, no_targets FROM aligned
    UNION ALL
    SELECT {kl}, category, 'Total', 5, sum(target), sum(actual), no_targets
    FROM aligned GROUP BY {kl}, category, no_targets),
scored AS (SELECT *, {_PCT_SQL} AS pct FROM report)
SELECT {out} category, block, CAST(position AS INT) AS position,
       CAST(target AS DOUBLE) AS target, CAST(actual AS DOUBLE) AS actual,
       pct AS attainment_pct, {_BAND_SQL} AS band
FROM scored
"""


TARGET_VS_ACTUAL_SQL = attainment_sql()
TARGET_ATTAINMENT_BY_PERIOD_SQL = attainment_sql(("company", "year", "month"))

ALIGN_TARGET_ACTUAL_SQL = f"""
WITH {_aligned_sql(())}
SELECT category, block, CAST(target AS DOUBLE) AS target, CAST(actual AS DOUBLE) AS actual, no_targets
FROM aligned
"""

BLOCK_ATTAINMENT_SQL = f"""
WITH {_aligned_sql(())}
SELECT category, block, {_PCT_SQL} AS attainment_pct FROM aligned
"""

ATTAINMENT_TOTAL_SQL = f"""
WITH {_aligned_sql(())},
tot AS (SELECT category, no_targets, sum(target) AS target, sum(actual) AS actual
        FROM aligned GROUP BY category, no_targets)
SELECT category, CAST(target AS DOUBLE) AS target, CAST(actual AS DOUBLE) AS actual,
       {_PCT_SQL} AS attainment_pct
FROM tot
"""

TARGET_VS_ACTUAL_FORMATTED_SQL = f"""
WITH r AS ({TARGET_VS_ACTUAL_SQL})
SELECT category, block,
       CASE WHEN target IS NULL OR target = 0 THEN '-'
            ELSE replace(format('{{:,}}', CAST(trunc(target) AS BIGINT)), ',', '.') END AS target_text,
       CASE WHEN actual IS NULL OR actual = 0 THEN '-'
            ELSE replace(format('{{:,}}', CAST(trunc(actual) AS BIGINT)), ',', '.') END AS actual_text,
       CASE WHEN attainment_pct IS NULL THEN '-'
            ELSE CAST(CAST(round_even(attainment_pct, 0) AS BIGINT) AS VARCHAR) || '%' END AS attainment_text,
       band
FROM r
"""

# Calendar days and partners of each sheet month without a target row.
TARGET_COVERAGE_SQL = f"""
WITH t AS (SELECT company, year, {_MONTH_SQL} AS month, day, category FROM daily_targets),
periods AS (
    SELECT DISTINCT company, year, month FROM t
    WHERE company IS NOT NULL AND year BETWEEN 1 AND 9999 AND month IS NOT NULL),
partners(partner) AS (VALUES ('Venda própria'), ('Laçador'), ('Tche'), ('Prime')),
grid AS (
    SELECT p.company, p.year, p.month, CAST(g.d AS DATE) AS d, pa.partner
    FROM periods p
    CROSS JOIN LATERAL (SELECT unnest(generate_series(make_date(p.year, p.month, 1),
                                                      last_day(make_date(p.year, p.month, 1)),
                                                      INTERVAL 1 DAY)) AS d) g
    CROSS JOIN partners pa)
SELECT company, year, month, CAST(day(d) AS INT) AS day, partner, CAST(isodow(d) - 1 AS INT) AS weekday_no
FROM grid g
WHERE NOT EXISTS (SELECT 1 FROM t WHERE t.company = g.company AND t.year = g.year AND t.month = g.month
                  AND t.day = day(g.d) AND t.category = g.partner)
"""
