"""Per-line projections of the scalar functions, one output row per input line.

These are the building blocks the reports use (month names, sale dates, day
blocks, formats) applied to a whole line table, handy for checking a
formatter or a parser against the data it will meet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comanda.functions import calendar, formats, numeric
from comanda.model import MONEY


def month_labels(lines: DataFrame) -> DataFrame:
    return lines.select("month", calendar.month_name("month").alias("month_label"))


def sale_dates(lines: DataFrame) -> DataFrame:
    return lines.select("date_text", calendar.parse_date("date_text").alias("sale_date"))


def weekday_names(lines: DataFrame) -> DataFrame:
    return lines.select("date_text", calendar.weekday_name(calendar.parse_date("date_text")).alias("weekday"))


def day_blocks(lines: DataFrame) -> DataFrame:
    return lines.select("day", calendar.day_block("day").alias("block"))


def service_ratios(lines: DataFrame) -> DataFrame:
    """Service over net in percent per line, guarded on a positive net."""
    return lines.select("net", "service", numeric.guarded_ratio("service", "net", 100.0).alias("ratio"))


def net_bands(lines: DataFrame) -> DataFrame:
    return lines.select("net", numeric.attainment_band("net").alias("band"))


def formatted(lines: DataFrame, column: str, fmt) -> DataFrame:
    return lines.select(column, fmt(column).alias("text"))


def normalize_sales(raw: DataFrame) -> DataFrame:
    """Raw check lines cast to the typed sales schema (amounts as decimal(18,4))."""
    return raw.select(
        F.col("check_id").cast("string"), F.col("company").cast("string"),
        F.col("year").cast("int"), F.col("month").cast("int"), F.col("day").cast("int"),
        F.col("date_text").cast("string"), F.col("category").cast("string"),
        F.col("qty").cast(MONEY), F.col("net").cast(MONEY), F.col("service").cast(MONEY),
    )


def fmt_int_br(lines): return formatted(lines, "net", formats.fmt_int_br)
def fmt_count_dash(lines): return formatted(lines, "qty", formats.fmt_count_dash)
def fmt_brl(lines): return formatted(lines, "net", formats.fmt_brl)
def fmt_money_us(lines): return formatted(lines, "net", formats.fmt_money_us)
def fmt_pct(lines): return formatted(lines, "net", formats.fmt_pct)
def fmt_pct_whole(lines): return formatted(lines, "net", formats.fmt_pct_whole)


# Reference SQL (DuckDB dialect) over the view ``check_lines``.
MONTH_NAME_SQL = """
SELECT month, CASE month WHEN 1 THEN 'Janeiro' WHEN 2 THEN 'Fevereiro' WHEN 3 THEN 'Março'
    WHEN 4 THEN 'Abril' WHEN 5 THEN 'Maio' WHEN 6 THEN 'Junho' WHEN 7 THEN 'Julho'
    WHEN 8 THEN 'Agosto' WHEN 9 THEN 'Setembro' WHEN 10 THEN 'Outubro'
    WHEN 11 THEN 'Novembro' WHEN 12 THEN 'Dezembro' END AS month_label
FROM check_lines
"""

_SALE_DATE = """CASE
    WHEN regexp_full_match(date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
        THEN CAST(try_strptime(date_text, '%Y-%m-%d') AS DATE)
    WHEN regexp_full_match(date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
        THEN CAST(try_strptime(date_text, '%Y-%m-%d %H:%M:%S') AS DATE)
    END"""

PARSE_DATE_SQL = f"SELECT date_text, {_SALE_DATE} AS sale_date FROM check_lines"

WEEKDAY_NAME_SQL = f"""
SELECT date_text,
       CASE isodow({_SALE_DATE}) WHEN 1 THEN 'Segunda-feira' WHEN 2 THEN 'Terça-feira'
            WHEN 3 THEN 'Quarta-feira' WHEN 4 THEN 'Quinta-feira' WHEN 5 THEN 'Sexta-feira'
            WHEN 6 THEN 'Sábado' WHEN 7 THEN 'Domingo' END AS weekday
FROM check_lines
"""

DAY_BLOCK_SQL = """
SELECT day, CASE WHEN day BETWEEN 1 AND 8 THEN '1 a 8' WHEN day BETWEEN 9 AND 15 THEN '9 a 15'
     WHEN day BETWEEN 16 AND 23 THEN '16 a 23' WHEN day BETWEEN 24 AND 31 THEN '24 a 31'
     ELSE 'Outro' END AS block
FROM check_lines
"""

GUARDED_RATIO_SQL = """
SELECT net, service,
       CASE WHEN net > 0 THEN service / net * 100 ELSE 0 END AS ratio
FROM check_lines
"""

ATTAINMENT_BAND_SQL = """
SELECT net, CASE WHEN net IS NULL THEN NULL WHEN round_even(net, 0) >= 100 THEN 'green'
                 WHEN round_even(net, 0) >= 95 THEN 'orange' ELSE 'red' END AS band
FROM check_lines
"""

FMT_INT_BR_SQL = """
SELECT net, CASE WHEN net IS NULL THEN '0'
                 ELSE replace(format('{:,}', CAST(round_even(net, 0) AS BIGINT)), ',', '.') END AS text
FROM check_lines
"""

FMT_COUNT_DASH_SQL = """
SELECT qty, CASE WHEN qty IS NULL OR qty = 0 THEN '-'
                 ELSE replace(format('{:,}', CAST(trunc(qty) AS BIGINT)), ',', '.') END AS text
FROM check_lines
"""

FMT_BRL_SQL = """
WITH c AS (SELECT net, round_even(CAST(net AS DECIMAL(38,10)), 2) AS d FROM check_lines)
SELECT net, CASE WHEN d IS NULL THEN NULL
                 ELSE (CASE WHEN d < 0 THEN '-' ELSE '' END) || 'R$' || chr(160)
                      || translate(format('{:,.2f}', abs(CAST(d AS DOUBLE))), ',.', '.,') END AS text
FROM c
"""

FMT_MONEY_US_SQL = """
SELECT net, 'R$ ' || format('{:,.2f}', net) AS text FROM check_lines
"""

FMT_PCT_SQL = """
SELECT net, format('{:.2f}', net) || '%' AS text FROM check_lines
"""

FMT_PCT_WHOLE_SQL = """
SELECT net, CASE WHEN net IS NULL THEN '-'
                 ELSE CAST(CAST(round_even(net, 0) AS BIGINT) AS VARCHAR) || '%' END AS text
FROM check_lines
"""

NORMALIZE_SALES_SQL = """
SELECT check_id, company, year, month, day, date_text, category,
       CAST(qty AS DECIMAL(18,4)) AS qty, CAST(net AS DECIMAL(18,4)) AS net,
       CAST(service AS DECIMAL(18,4)) AS service
FROM check_lines
"""


def money_amounts(texts: DataFrame, column: str = "text") -> DataFrame:
    """US-style money texts read back into amounts (``decimal(18,2)``)."""
    return texts.select(F.col(column).alias("text"), numeric.parse_money(column).alias("amount"))


def pct_values(texts: DataFrame, column: str = "text") -> DataFrame:
    """Percentage texts (``95%``, ``95,5%``) read back into numbers."""
    return texts.select(F.col(column).alias("text"), numeric.parse_pct(column).alias("value"))
