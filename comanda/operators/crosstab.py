"""Daily cross-tabs, dense chart series and per-company daily and weekday figures.

Cross-tabs are returned long: one row per (category, day) cell plus margin
rows flagged ``row_total``/``col_total``, so no day list is ever collected
to the driver; a caller that wants the wide matrix pivots the small result.
Cells are aggregated once (partial aggregation, one shuffle) and the grid,
the margins and the zero-fill work on that small aggregate only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comanda.functions.calendar import parse_date, weekday_label, weekday_no
from comanda.functions.numeric import from_units, sum_units, units
from comanda.model import DEFAULT_TAXONOMY, TOTAL_LABEL, Taxonomy
from comanda.operators.filters import partner_lines


def _dense(cells: DataFrame, x: str, series: str, value: str) -> DataFrame:
    """Every observed ``x`` times every observed ``series``, zero where no cell exists.

    Built in one pipeline over the cell aggregate (never by joining distinct
    lists back to it, which the optimizer would turn into extra scans of the
    source): the observed ``x`` values ride along on every cell, each series
    gathers its cells into a map (at most one entry per ``x``), and the grid
    is read off that map.  Nothing held is larger than the output grid.
    """
    everything = Window.partitionBy(F.lit(0))
    with_xs = cells.withColumn("_xs", F.collect_set(x).over(everything))
    per_series = with_xs.groupBy(series).agg(
        F.map_from_entries(F.collect_list(F.struct(x, value))).alias("_cells"),
        F.first("_xs").alias("_xs"))
    return per_series.select(
        series, F.explode("_xs").alias(x),
        F.coalesce(F.try_element_at("_cells", F.col(x)), F.lit(0).cast("long")).alias(value))


def condensed(lines: DataFrame) -> DataFrame:
    """The lines added up per category, day and date: all that the page tables read, but the checks.

    The result has the columns of lines and can stand in for them.  It has as many rows as the
    calendar and the categories give, however many lines there are.
    """
    sums = lines.groupBy("category", "day", parse_date("date_text").cast("string").alias("date_text")).agg(
        *[sum_units(c).alias(c) for c in ("qty", "net", "service")])
    return sums.select("category", "day", "date_text", *[from_units(c).alias(c) for c in ("qty", "net", "service")])


def crosstab(lines: DataFrame, measure: str) -> DataFrame:
    """Category x day-of-month sums of ``measure`` with margins, in long form.

    Lines with a null category or day are left out of cells and margins.
    Columns: category, day, row_total, col_total, value.
    """
    base = lines.filter(F.col("category").isNotNull() & F.col("day").isNotNull())
    cells = base.groupBy("category", "day").agg(sum_units(measure).alias("value"))
    inner = _dense(cells, "day", "category", "value").select(
        "category", "day", F.lit(False).alias("row_total"), F.lit(False).alias("col_total"), "value")
    margins = (cells.cube("category", "day")
               .agg(F.sum("value").alias("value"),
                    F.grouping("category").alias("gc"), F.grouping("day").alias("gd"))
               .filter((F.col("gc") + F.col("gd")) > 0)
               .select("category", "day", (F.col("gc") == 1).alias("row_total"),
                       (F.col("gd") == 1).alias("col_total"), "value"))
    both = inner.unionByName(margins)
    return both.select("category", F.col("day").cast("int").alias("day"), "row_total", "col_total",
                       from_units("value").alias("value"))


def pivot_partner_qty(lines: DataFrame, tax: Taxonomy = DEFAULT_TAXONOMY) -> DataFrame:
    """Guests by partner and day, with margins."""
    return crosstab(partner_lines(lines, tax), "qty")


def pivot_partner_net(lines: DataFrame, tax: Taxonomy = DEFAULT_TAXONOMY) -> DataFrame:
    """Net of the partners' own lines by partner and day, with margins."""
    return crosstab(partner_lines(lines, tax), "net")


def pivot_category_qty(lines: DataFrame) -> DataFrame:
    return crosstab(lines, "qty")


def pivot_category_net(lines: DataFrame) -> DataFrame:
    return crosstab(lines, "net")


def flag_totals(crosstab_long: DataFrame) -> DataFrame:
    """Marks margin cells with a non-zero value for highlighting."""
    margin = F.col("row_total") | F.col("col_total")
    return crosstab_long.withColumn("highlight", margin & (F.col("value") != 0))


def daily_trend(lines: DataFrame) -> DataFrame:
    """Dense (day, category) revenue series: observed days x observed categories."""
    base = lines.filter(F.col("category").isNotNull() & F.col("day").isNotNull())
    cells = base.groupBy("day", "category").agg(sum_units("net").alias("revenue"))
    dense = _dense(cells, "day", "category", "revenue")
    return dense.select(F.col("day").cast("int").alias("day"), "category", from_units("revenue").alias("revenue"))


def _dated(lines: DataFrame) -> DataFrame:
    d = parse_date("date_text")
    return lines.withColumn("sale_date", d).filter(F.col("sale_date").isNotNull())


def weekday_sales(lines: DataFrame) -> DataFrame:
    """Dense (weekday, category) revenue series from the sale date text."""
    base = _dated(lines.filter(F.col("category").isNotNull()))
    cells = base.groupBy(weekday_no("sale_date").alias("weekday_no"), "category").agg(
        sum_units("net").alias("revenue"))
    dense = _dense(cells, "weekday_no", "category", "revenue")
    return dense.select(
        F.col("weekday_no").cast("int").alias("weekday_no"),
        weekday_label("weekday_no").alias("weekday"),
        "category", from_units("revenue").alias("revenue"))


def weekday_sales_by_company(lines: DataFrame) -> DataFrame:
    """Revenue per observed (company, weekday, category); not densified."""
    base = _dated(lines.filter(F.col("category").isNotNull() & F.col("company").isNotNull()))
    agg = base.groupBy("company", weekday_no("sale_date").alias("weekday_no"), "category").agg(
        sum_units("net").alias("revenue"))
    return agg.select("company", F.col("weekday_no").cast("int").alias("weekday_no"), "category",
                      from_units("revenue").alias("revenue"))


def daily_company_revenue(lines: DataFrame, tax: Taxonomy = DEFAULT_TAXONOMY) -> DataFrame:
    """Lines, net, service and partner guests per company and calendar day."""
    keys = ["company", "year", "month", "day"]
    is_partner = F.col("category").isin(list(tax.partners))
    agg = lines.dropna(subset=keys).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("lines"),
        sum_units("net").alias("net"),
        sum_units("service").alias("service"),
        F.coalesce(F.sum(F.when(is_partner, units("qty"))), F.lit(0).cast("long")).alias("pax"),
    )
    return agg.select(*keys, F.col("lines").cast("bigint").alias("lines"), from_units("net").alias("net"),
                      from_units("service").alias("service"), from_units("pax").alias("pax"))


def _crosstab_sql(measure: str, where: str) -> str:
    return f"""
WITH base AS (
    SELECT category, day, CAST({measure} AS DECIMAL(18,4)) AS v FROM check_lines
    WHERE category IS NOT NULL AND day IS NOT NULL {where}),
cells AS (SELECT category, day, coalesce(sum(v), 0) AS value FROM base GROUP BY category, day),
cats AS (SELECT DISTINCT category FROM cells),
days AS (SELECT DISTINCT day FROM cells)
SELECT c.category, d.day, false AS row_total, false AS col_total,
       CAST(coalesce(x.value, 0) AS DOUBLE) AS value
FROM cats c CROSS JOIN days d LEFT JOIN cells x ON x.category = c.category AND x.day = d.day
UNION ALL
SELECT category, NULL, false, true, CAST(sum(value) AS DOUBLE) FROM cells GROUP BY category
UNION ALL
SELECT NULL, day, true, false, CAST(sum(value) AS DOUBLE) FROM cells GROUP BY day
UNION ALL
SELECT NULL, NULL, true, true, CAST(sum(value) AS DOUBLE) FROM cells HAVING count(*) > 0
"""


_PARTNER_FILTER = "AND category IN ('Venda própria', 'Laçador', 'Tche', 'Prime')"

# Reference SQL (DuckDB dialect) over the view ``check_lines``.
PIVOT_PARTNER_QTY_SQL = _crosstab_sql("qty", _PARTNER_FILTER)
PIVOT_PARTNER_NET_SQL = _crosstab_sql("net", _PARTNER_FILTER)
PIVOT_CATEGORY_QTY_SQL = _crosstab_sql("qty", "")
PIVOT_CATEGORY_NET_SQL = _crosstab_sql("net", "")

FLAG_TOTALS_SQL = f"""
SELECT *, (row_total OR col_total) AND value <> 0 AS highlight FROM ({PIVOT_PARTNER_QTY_SQL})
"""

DAILY_TREND_SQL = """
WITH cells AS (
    SELECT day, category, coalesce(sum(CAST(net AS DECIMAL(18,4))), 0) AS revenue FROM check_lines
    WHERE category IS NOT NULL AND day IS NOT NULL GROUP BY day, category)
SELECT d.day, c.category, CAST(coalesce(x.revenue, 0) AS DOUBLE) AS revenue
FROM (SELECT DISTINCT day FROM cells) d CROSS JOIN (SELECT DISTINCT category FROM cells) c
LEFT JOIN cells x ON x.day = d.day AND x.category = c.category
"""

# Sale date: 'yyyy-mm-dd', optionally followed by ' HH:MM:SS'; anything else is no date.
SALE_DATE_SQL_EXPR = """CASE
    WHEN regexp_full_match(date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
        THEN CAST(try_strptime(date_text, '%Y-%m-%d') AS DATE)
    WHEN regexp_full_match(date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
        THEN CAST(try_strptime(date_text, '%Y-%m-%d %H:%M:%S') AS DATE)
    END"""

WEEKDAY_SALES_SQL = f"""
WITH dated AS (
    SELECT {SALE_DATE_SQL_EXPR} AS d, category, CAST(net AS DECIMAL(18,4)) AS net
    FROM check_lines WHERE category IS NOT NULL),
cells AS (
    SELECT CAST(isodow(d) - 1 AS INT) AS weekday_no, category, coalesce(sum(net), 0) AS revenue
    FROM dated WHERE d IS NOT NULL GROUP BY 1, 2),
names(weekday_no, weekday) AS (
    VALUES (0, 'Segunda-feira'), (1, 'Terça-feira'), (2, 'Quarta-feira'), (3, 'Quinta-feira'),
           (4, 'Sexta-feira'), (5, 'Sábado'), (6, 'Domingo'))
SELECT w.weekday_no, n.weekday, c.category, CAST(coalesce(x.revenue, 0) AS DOUBLE) AS revenue
FROM (SELECT DISTINCT weekday_no FROM cells) w CROSS JOIN (SELECT DISTINCT category FROM cells) c
JOIN names n ON n.weekday_no = w.weekday_no
LEFT JOIN cells x ON x.weekday_no = w.weekday_no AND x.category = c.category
"""

WEEKDAY_SALES_BY_COMPANY_SQL = f"""
WITH dated AS (
    SELECT company, {SALE_DATE_SQL_EXPR} AS d, category, CAST(net AS DECIMAL(18,4)) AS net
    FROM check_lines WHERE category IS NOT NULL AND company IS NOT NULL)
SELECT company, CAST(isodow(d) - 1 AS INT) AS weekday_no, category,
       CAST(coalesce(sum(net), 0) AS DOUBLE) AS revenue
FROM dated WHERE d IS NOT NULL GROUP BY 1, 2, 3
"""

DAILY_COMPANY_REVENUE_SQL = """
SELECT company, year, month, day, count(*) AS lines,
       CAST(coalesce(sum(CAST(net AS DECIMAL(18,4))), 0) AS DOUBLE) AS net,
       CAST(coalesce(sum(CAST(service AS DECIMAL(18,4))), 0) AS DOUBLE) AS service,
       CAST(coalesce(sum(CASE WHEN category IN ('Venda própria', 'Laçador', 'Tche', 'Prime')
                              THEN CAST(qty AS DECIMAL(18,4)) END), 0) AS DOUBLE) AS pax
FROM check_lines
WHERE company IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL
GROUP BY 1, 2, 3, 4
"""


def crosstab_wide(long: DataFrame, days=None) -> DataFrame:
    """The matrix as displayed: one row per category plus ``Total``, one column per day plus ``Total``.

    Pivots the small long result.  Without ``days`` Spark collects the
    observed day labels (at most one per day of month) to build the columns.
    """
    label = F.when(F.col("row_total"), F.lit(TOTAL_LABEL)).otherwise(F.col("category"))
    column = F.when(F.col("col_total"), F.lit(TOTAL_LABEL)).otherwise(F.col("day").cast("string"))
    keyed = long.select(label.alias("category"), column.alias("column"), "value")
    values = None if days is None else [str(d) for d in days] + [TOTAL_LABEL]
    return keyed.groupBy("category").pivot("column", values).agg(F.first("value")).fillna(0)
