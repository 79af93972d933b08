"""Category page measures: totals, shares, the total row and the bar series."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comanda.functions.formats import fmt_money_us, fmt_pct
from comanda.functions.numeric import SCALE, from_units, guarded_ratio, sum_units, units_to_money
from comanda.model import DEFAULT_TAXONOMY, MONTHS, TOTAL_LABEL, WILDCARD


def _all_category_sums(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    return (lines.groupBy(*keys, "category")
            .agg(sum_units("qty").alias("qty"), sum_units("net").alias("net")))


def category_sums(lines: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Exact quantity and net per non-null category (sums in units of 1/10000)."""
    return (lines.filter(F.col("category").isNotNull())
            .groupBy(*keys, "category")
            .agg(sum_units("qty").alias("qty"), sum_units("net").alias("net")))


def category_totals(lines: DataFrame) -> DataFrame:
    """Quantity and net per distinct non-null category (exact text)."""
    s = category_sums(lines)
    return s.select("category", from_units("qty").alias("qty"), from_units("net").alias("net"))


def _cents(net_units):
    """Units rounded half-even to whole cents, still in units."""
    return (F.bround(units_to_money(net_units), 2) * F.lit(SCALE)).cast("long")


def _gathered(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per group holding its category sums and the group totals.

    Categories are summed first (map-side combined); then each group's
    category rows, at most one per distinct category, are gathered into a
    list beside the totals over non-null categories.  Without keys this is a
    global aggregate, which yields its row even for empty input, so the
    total row always exists; with keys, a group whose lines all lack a
    category still gets one.  Rows and total come out of this one pipeline.
    """
    listed = F.col("category").isNotNull()
    sums = _all_category_sums(lines, keys)
    aggs = [
        F.collect_list(F.struct("category", "qty", "net")).alias("cats"),
        F.coalesce(F.sum(F.when(listed, F.col("qty"))), F.lit(0).cast("long")).alias("all_qty"),
        F.coalesce(F.sum(F.when(listed, F.col("net"))), F.lit(0).cast("long")).alias("all_net"),
        F.coalesce(F.sum(F.when(listed, _cents(F.col("net")))), F.lit(0).cast("long")).alias("all_cents"),
    ]
    return sums.groupBy(*keys).agg(*aggs) if keys else sums.agg(*aggs)


def _category_rows(gathered: DataFrame, keys: Sequence[str], with_total: bool) -> DataFrame:
    """Category rows (and the total row) of each gathered group, amounts in units."""
    body = F.transform(
        F.filter("cats", lambda c: c["category"].isNotNull()),
        lambda c: F.struct(c["category"].alias("category"), F.lit(False).alias("is_total"),
                           c["qty"].alias("qty"), c["net"].alias("net")))
    rows = body
    if with_total:
        total = F.struct(F.lit(TOTAL_LABEL).alias("category"), F.lit(True).alias("is_total"),
                         F.col("all_qty").alias("qty"), F.col("all_cents").alias("net"))
        rows = F.concat(body, F.array(total))
    return gathered.select(*keys, "all_net", F.inline(rows))


def _share(net, all_net):
    return guarded_ratio(from_units(net), from_units(all_net), 100.0)


def category_share(lines: DataFrame) -> DataFrame:
    """Each category's percentage of the total net of non-null categories."""
    rows = _category_rows(_gathered(lines, ()), (), with_total=False)
    return rows.select("category", _share(F.col("net"), F.col("all_net")).alias("share_pct"))


def append_total_row(lines: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Category totals flagged ``is_total`` false plus a ``Total`` row per group (amounts in units).

    The total adds the quantities and the cent-rounded nets.  Without keys
    the total row exists even when there are no categories.
    """
    rows = _category_rows(_gathered(lines, keys), keys, with_total=True)
    return rows.select(*keys, "category", "is_total", "qty", "net")


def category_summary(lines: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Quantity, net and share per category, plus a total row whose share is 100."""
    rows = _category_rows(_gathered(lines, keys), keys, with_total=True)
    share = F.when(F.col("is_total"), F.lit(100.0)).otherwise(_share(F.col("net"), F.col("all_net")))
    return rows.select(*keys, "category", "is_total", from_units("qty").alias("qty"),
                       from_units("net").alias("net"), share.alias("share_pct"))


def summary_formatted(summary: DataFrame) -> DataFrame:
    """The summary as the category page prints it: quantities as they are, money and shares as text.

    ``position`` counts the categories in ascending order, and the total row comes last.
    """
    cents = F.bround(F.col("net").cast("decimal(38,10)"), 2)
    position = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy("is_total", "category"))
    return summary.select(position.alias("position"), "category", "is_total", "qty", fmt_money_us(cents.cast("double")).alias("net_text"),
                          fmt_pct("share_pct").alias("share_text"))


def category_revenue_series(summary: DataFrame) -> DataFrame:
    """Bar series: cent-rounded net per summary row, total bar included, with a US label."""
    revenue = F.bround(F.col("net").cast("decimal(38,10)"), 2)
    return summary.select(
        "category", "is_total",
        revenue.cast("double").alias("revenue"),
        fmt_money_us(revenue.cast("double")).alias("label"),
    )


def order_by_domain(df: DataFrame, column: str = "category",
                    values: Sequence[str] | None = None) -> DataFrame:
    """Adds a 1-based ``position`` of ``column`` in ``values`` and orders by it.

    Values outside the list get a null position and sort last.
    """
    vals = list(DEFAULT_TAXONOMY.listed if values is None else values)
    pos = F.array_position(F.array(*[F.lit(v) for v in vals]), F.col(column))
    with_pos = df.withColumn("position", F.when(pos > 0, pos.cast("int")))
    return with_pos.orderBy(F.col("position").asc_nulls_last(), F.col(column))


def net_service_totals(lines: DataFrame) -> DataFrame:
    """Net and service over every selected line, each summed on its own."""
    t = lines.agg(sum_units("net").alias("net"), sum_units("service").alias("service"))
    return t.select(from_units("net").alias("net"), from_units("service").alias("service"))


def filter_options(lines: DataFrame) -> DataFrame:
    """Option lists of the selection widgets from the unfiltered lines.

    Each dimension lists ``Todos`` at position 0, then its distinct non-null
    values ascending (numbers numerically, text by code point); months are
    always the twelve names.  Values are deduplicated by a distributed
    aggregate before they are numbered, one window partition per dimension.
    """
    def values(dim: str, numeric: bool) -> DataFrame:
        c = F.col(dim)
        return (lines.select(c.alias("v")).filter(F.col("v").isNotNull()).distinct()
                .select(F.lit(dim).alias("dimension"),
                        (F.col("v") if numeric else F.lit(None)).cast("long").alias("num"),
                        F.col("v").cast("string").alias("value")))

    data = (values("company", False).unionByName(values("year", True))
            .unionByName(values("day", True)).unionByName(values("category", False)))
    w = Window.partitionBy("dimension").orderBy(F.col("num").asc_nulls_last(), F.col("value"))
    numbered = data.select("dimension", F.row_number().over(w).cast("int").alias("position"), "value")
    spark = lines.sparkSession
    fixed = spark.createDataFrame(
        [(d, 0, WILDCARD) for d in ("company", "year", "month", "day", "category")]
        + [("month", i + 1, m) for i, m in enumerate(MONTHS)],
        "dimension string, position int, value string")
    return fixed.unionByName(numbered)


# Reference SQL (DuckDB dialect) over the view ``check_lines``.
CATEGORY_TOTALS_SQL = """
SELECT category,
       CAST(coalesce(sum(CAST(qty AS DECIMAL(18,4))), 0) AS DOUBLE) AS qty,
       CAST(coalesce(sum(CAST(net AS DECIMAL(18,4))), 0) AS DOUBLE) AS net
FROM check_lines WHERE category IS NOT NULL GROUP BY category
"""

CATEGORY_SHARE_SQL = """
WITH s AS (
    SELECT category, coalesce(sum(CAST(net AS DECIMAL(18,4))), 0) AS net
    FROM check_lines WHERE category IS NOT NULL GROUP BY category),
t AS (SELECT coalesce(sum(net), 0) AS all_net FROM s)
SELECT category,
       CASE WHEN all_net > 0 THEN CAST(net AS DOUBLE) / CAST(all_net AS DOUBLE) * 100 ELSE 0 END AS share_pct
FROM s, t
"""

APPEND_TOTAL_ROW_SQL = """
WITH s AS (
    SELECT category,
           coalesce(sum(CAST(qty AS DECIMAL(18,4))), 0) AS qty,
           coalesce(sum(CAST(net AS DECIMAL(18,4))), 0) AS net
    FROM check_lines WHERE category IS NOT NULL GROUP BY category)
SELECT category, false AS is_total, CAST(qty AS DOUBLE) AS qty, CAST(net AS DOUBLE) AS net FROM s
UNION ALL
SELECT 'Total', true, CAST(coalesce(sum(qty), 0) AS DOUBLE),
       CAST(coalesce(sum(round_even(net, 2)), 0) AS DOUBLE) FROM s
"""

CATEGORY_SUMMARY_SQL = """
WITH s AS (
    SELECT category,
           coalesce(sum(CAST(qty AS DECIMAL(18,4))), 0) AS qty,
           coalesce(sum(CAST(net AS DECIMAL(18,4))), 0) AS net
    FROM check_lines WHERE category IS NOT NULL GROUP BY category),
t AS (SELECT coalesce(sum(net), 0) AS all_net FROM s)
SELECT category, false AS is_total, CAST(qty AS DOUBLE) AS qty, CAST(net AS DOUBLE) AS net,
       CASE WHEN all_net > 0 THEN CAST(net AS DOUBLE) / CAST(all_net AS DOUBLE) * 100 ELSE 0 END AS share_pct
FROM s, t
UNION ALL
SELECT 'Total', true, CAST(coalesce(sum(qty), 0) AS DOUBLE),
       CAST(coalesce(sum(round_even(net, 2)), 0) AS DOUBLE), 100.0 FROM s
"""

CATEGORY_REVENUE_SERIES_SQL = f"""
WITH summary AS ({CATEGORY_SUMMARY_SQL}),
r AS (SELECT category, is_total, round_even(CAST(net AS DECIMAL(38,10)), 2) AS revenue FROM summary)
SELECT category, is_total, CAST(revenue AS DOUBLE) AS revenue,
       'R$ ' || format('{{:,.2f}}', CAST(revenue AS DOUBLE)) AS label
FROM r
"""

# The summary printed as the category page shows it.
CATEGORY_SUMMARY_FORMATTED_SQL = f"""
SELECT row_number() OVER (ORDER BY is_total, category) AS position, category, is_total, qty,
       'R$ ' || format('{{:,.2f}}', CAST(round_even(CAST(net AS DECIMAL(38,10)), 2) AS DOUBLE)) AS net_text,
       format('{{:.2f}}', share_pct) || '%' AS share_text
FROM ({CATEGORY_SUMMARY_SQL})
"""

ORDER_BY_DOMAIN_SQL = f"""
WITH t AS ({CATEGORY_TOTALS_SQL}),
domain(category, position) AS (
    VALUES ('Venda própria', 1), ('Laçador', 2), ('Tche', 3), ('Prime', 4),
           ('Bebidas', 5), ('Souvenir', 6), ('Cozinha', 7), ('Extras', 8))
SELECT t.category, t.qty, t.net, d.position
FROM t LEFT JOIN domain d ON d.category = t.category
"""

NET_SERVICE_TOTALS_SQL = """
SELECT CAST(coalesce(sum(CAST(net AS DECIMAL(18,4))), 0) AS DOUBLE) AS net,
       CAST(coalesce(sum(CAST(service AS DECIMAL(18,4))), 0) AS DOUBLE) AS service
FROM check_lines
"""

FILTER_OPTIONS_SQL = """
WITH dims(dimension) AS (VALUES ('company'), ('year'), ('month'), ('day'), ('category')),
months(position, value) AS (
    VALUES (1, 'Janeiro'), (2, 'Fevereiro'), (3, 'Março'), (4, 'Abril'), (5, 'Maio'), (6, 'Junho'),
           (7, 'Julho'), (8, 'Agosto'), (9, 'Setembro'), (10, 'Outubro'), (11, 'Novembro'),
           (12, 'Dezembro'))
SELECT dimension, 0 AS position, 'Todos' AS value FROM dims
UNION ALL SELECT 'month', position, value FROM months
UNION ALL SELECT 'company', CAST(row_number() OVER (ORDER BY company COLLATE "binary") AS INT), company
    FROM (SELECT DISTINCT company FROM check_lines WHERE company IS NOT NULL)
UNION ALL SELECT 'category', CAST(row_number() OVER (ORDER BY category COLLATE "binary") AS INT), category
    FROM (SELECT DISTINCT category FROM check_lines WHERE category IS NOT NULL)
UNION ALL SELECT 'year', CAST(row_number() OVER (ORDER BY year) AS INT), CAST(year AS VARCHAR)
    FROM (SELECT DISTINCT year FROM check_lines WHERE year IS NOT NULL)
UNION ALL SELECT 'day', CAST(row_number() OVER (ORDER BY day) AS INT), CAST(day AS VARCHAR)
    FROM (SELECT DISTINCT day FROM check_lines WHERE day IS NOT NULL)
"""

# The category summary of every (company, year, month) with all three present.
CATEGORY_SUMMARY_BY_PERIOD_SQL = """
WITH lines AS (
    SELECT company, year, month, category,
           CAST(qty AS DECIMAL(18,4)) AS qty, CAST(net AS DECIMAL(18,4)) AS net
    FROM check_lines WHERE company IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL),
periods AS (SELECT DISTINCT company, year, month FROM lines),
s AS (
    SELECT company, year, month, category, coalesce(sum(qty), 0) AS qty, coalesce(sum(net), 0) AS net
    FROM lines WHERE category IS NOT NULL GROUP BY company, year, month, category),
t AS (SELECT company, year, month, coalesce(sum(net), 0) AS all_net,
             coalesce(sum(qty), 0) AS all_qty, coalesce(sum(round_even(net, 2)), 0) AS rounded
      FROM s GROUP BY company, year, month)
SELECT s.company, s.year, s.month, s.category, false AS is_total,
       CAST(s.qty AS DOUBLE) AS qty, CAST(s.net AS DOUBLE) AS net,
       CASE WHEN t.all_net > 0 THEN CAST(s.net AS DOUBLE) / CAST(t.all_net AS DOUBLE) * 100 ELSE 0 END
           AS share_pct
FROM s JOIN t USING (company, year, month)
UNION ALL
SELECT p.company, p.year, p.month, 'Total', true, CAST(coalesce(t.all_qty, 0) AS DOUBLE),
       CAST(coalesce(t.rounded, 0) AS DOUBLE), 100.0
FROM periods p LEFT JOIN t USING (company, year, month)
"""
