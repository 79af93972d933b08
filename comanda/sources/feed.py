"""Parse raw sales-endpoint responses into typed check lines.

Each fetch body is parsed once into Spark's VARIANT type, so the JSON work
stays inside the JVM and every body is checked exactly: a payload is usable
when the fetch returned 200 and the body is an array of objects or one
object of equal-length column arrays.  A record is usable when its amounts
are null, JSON numbers or plain point-decimal strings, its year, month
and day are null or integers, and all of them fit their columns.  Unusable payloads and records are kept in
quarantine frames with a reason, never dropped silently.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comanda.model import MONEY
from comanda.operators.targets import attainment_sql
from comanda.sources.payloads import is_whole, sealed_json

# Source field of each typed column of a record.
FIELDS = (
    ("check_id", "conta"), ("company", "Empresa"), ("year", "Ano"), ("month", "Mes"),
    ("day", "Dia"), ("date_text", "Data"), ("category", "Categoria"),
    ("qty", "QTD"), ("net", "TotalLiq"), ("service", "servico"),
)
AMOUNT_FIELDS = ("QTD", "TotalLiq", "servico")
CALENDAR_FIELDS = ("Ano", "Mes", "Dia")
LINE_COLUMNS = ("feed_id", "fetched_at", "record_no", "check_id", "company", "year", "month", "day",
                "date_text", "category", "qty", "net", "service")

_PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"
_INTEGER_TYPE = r"^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL\([0-9]+,0\))\z"
_NUMBER_TYPE = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL\([0-9]+,[0-9]+\))\z"


@dataclass
class FeedParse:
    """Typed lines of usable records, and the quarantined payloads and records."""

    lines: DataFrame
    bad_payloads: DataFrame
    bad_records: DataFrame


def _vtype(v: Column) -> Column:
    return F.schema_of_variant(v)


def _field(rec: Column, name: str) -> Column:
    return F.try_variant_get(rec, f"$.{name}", "variant")


def _is_json_null(v: Column) -> Column:
    return v.isNull() | F.is_variant_null(v)


def _text(v: Column) -> Column:
    """A string as sent, or the JSON text of any other value; null for JSON null."""
    return F.when(~_is_json_null(v), F.try_variant_get(v, "$", "string"))


def _amount_ok(v: Column, t: Column) -> Column:
    s = F.try_variant_get(v, "$", "string")
    return (_is_json_null(v) | t.rlike(_NUMBER_TYPE)
            | ((t == "STRING") & F.coalesce(s.rlike(_PLAIN_DECIMAL), F.lit(False))))


def _amount(v: Column, t: Column) -> Column:
    return (F.when(_is_json_null(v), F.lit(None).cast(MONEY))
            .when(t == "STRING", F.try_variant_get(v, "$", "string").try_cast(MONEY))
            .otherwise(F.try_variant_get(v, "$", "decimal(18,4)")))


def _integer_ok(v: Column, t: Column) -> Column:
    return _is_json_null(v) | t.rlike(_INTEGER_TYPE)


def _check_id(v: Column, t: Column) -> Column:
    return (F.when(_is_json_null(v), F.lit(None).cast("string"))
            .when(t == "STRING", F.try_variant_get(v, "$", "string"))
            .otherwise(F.try_variant_get(v, "$", "decimal(38,0)").cast("string")))


def tagged_feed(feed: DataFrame) -> DataFrame:
    """Lines and quarantine rows from one pass over the feed, told apart by ``kind``.

    Each body is parsed once; payload checks, record extraction for both
    payload shapes, record checks and typing all happen in one projection
    and one generator.  ``kind`` is ``line`` for a typed line, ``payload``
    for an unusable payload and ``record`` for an unusable record, with
    ``reason`` saying why.  It suits a single exactly-once sink.
    """
    whole = feed.select("feed_id", "fetched_at", "status_code", "body", sealed_json("body").alias("w"))
    first = F.substring(F.ltrim(F.col("body"), F.lit(" \t\n\r")), 1, 1)
    body = F.when(is_whole("w", "body"), F.try_variant_get("w", "$[0]", "variant"))
    parsed = whole.select("feed_id", "fetched_at", "status_code", body.alias("v"),
                         F.when(first == "[", F.lit("ARRAY")).when(first == "{", F.lit("OBJECT"))
                         .otherwise(F.lit("OTHER")).alias("shape"))
    shape = F.col("shape")
    as_array = F.try_variant_get("v", "$", "array<variant>")
    as_map = F.try_variant_get("v", "$", "map<string,variant>")
    column_lengths = F.transform(
        F.map_values(as_map), lambda x: F.coalesce(F.size(F.try_variant_get(x, "$", "array<variant>")), F.lit(-1)))
    payload_reason = (
        F.when(F.col("status_code") != 200, F.concat(F.lit("status "), F.col("status_code").cast("string")))
        .when(F.col("v").isNull(), F.lit("body is not valid JSON"))
        .when(shape.startswith("ARRAY"),
              F.when(~F.forall(as_array, lambda x: F.schema_of_variant(x).startswith("OBJECT")),
                     F.lit("array element is not an object")))
        .when(shape.startswith("OBJECT"),
              F.when(F.exists(column_lengths, lambda n: n < 0), F.lit("object value is not an array"))
              .when(F.size(F.array_distinct(column_lengths)) > 1, F.lit("column arrays differ in length")))
        .otherwise(F.lit("body is neither an array nor an object"))
    )
    field_names = [src for _, src in FIELDS]
    is_object = F.col("shape") == "OBJECT"
    checked = parsed.select(
        "feed_id", "fetched_at", "shape", payload_reason.alias("payload_reason"),
        F.when(F.col("shape") == "ARRAY", as_array).alias("rows"),
        *[F.when(is_object, F.try_variant_get("v", f"$.{src}", "array<variant>")).alias(f"c_{src}")
          for src in field_names])

    # Array payloads: one struct of field values per element.
    from_rows = F.transform(
        "rows",
        lambda rec: F.struct(*[F.try_variant_get(rec, f"$.{src}", "variant").alias(src) for src in field_names]))
    # Object payloads: each column array is extracted once and the arrays are
    # zipped; a missing column becomes nulls of the common length.
    n = F.coalesce(F.greatest(*[F.size(f"c_{src}") for src in field_names]), F.lit(0))
    padded = [F.coalesce(F.col(f"c_{src}"), F.array_repeat(F.lit(None).cast("variant"), n)).alias(src)
              for src in field_names]
    from_columns = F.arrays_zip(*padded)
    records = (F.when(F.col("payload_reason").isNotNull(), F.lit(None))
               .when(F.col("shape") == "ARRAY", from_rows)
               .otherwise(from_columns))
    exploded = checked.select(
        "feed_id", "fetched_at", "payload_reason",
        F.posexplode_outer(records).alias("record_no", "r"))
    exploded = exploded.filter(F.col("payload_reason").isNotNull() | F.col("r").isNotNull())

    # Stage the work so each value's variant type and each record's outcome
    # are computed once, not once per output column that depends on them.
    checked_fields = AMOUNT_FIELDS + CALENDAR_FIELDS + ("conta",)
    typed_fields = exploded.select(
        "feed_id", "fetched_at", "payload_reason", "record_no",
        *[F.col(f"r.{src}").alias(src) for _, src in FIELDS],
        *[_vtype(F.col(f"r.{src}")).alias(f"t_{src}") for src in checked_fields])
    typed_fields = typed_fields.select(
        "*", *[_amount(F.col(src), F.col(f"t_{src}")).alias(f"n_{src}") for src in AMOUNT_FIELDS],
        *[F.try_variant_get(F.col(src), "$", "int").alias(f"n_{src}") for src in CALENDAR_FIELDS])
    record_reason = None
    for src in AMOUNT_FIELDS:
        cond, msg = ~_amount_ok(F.col(src), F.col(f"t_{src}")), F.lit(f"{src} is not a number")
        record_reason = F.when(cond, msg) if record_reason is None else record_reason.when(cond, msg)
    for src in CALENDAR_FIELDS:
        record_reason = record_reason.when(~_integer_ok(F.col(src), F.col(f"t_{src}")),
                                           F.lit(f"{src} is not an integer"))
    for src in AMOUNT_FIELDS + CALENDAR_FIELDS:
        record_reason = record_reason.when(~_is_json_null(F.col(src)) & F.col(f"n_{src}").isNull(),
                                           F.lit(f"{src} is too large"))
    assessed = typed_fields.withColumn(
        "reason", F.when(F.col("payload_reason").isNull(), record_reason).otherwise(F.col("payload_reason")))
    kind = (F.when(F.col("payload_reason").isNotNull(), F.lit("payload"))
            .when(F.col("reason").isNotNull(), F.lit("record")).otherwise(F.lit("line")))
    is_line = F.col("reason").isNull()

    def typed(expr):
        return F.when(is_line, expr)

    # The typed record comes out of a one-element generator: filters that
    # callers put on its columns (kind, category, keys) then run after the
    # parse, instead of being pushed into it and re-evaluating the parse.
    record = F.struct(
        kind.alias("kind"), F.col("feed_id"), F.col("fetched_at"),
        F.when(F.col("payload_reason").isNull(), F.col("record_no").cast("int")).alias("record_no"),
        typed(_check_id(F.col("conta"), F.col("t_conta"))).alias("check_id"),
        typed(_text(F.col("Empresa"))).alias("company"),
        *[typed(F.col(f"n_{src}")).alias(dst)
          for dst, src in (("year", "Ano"), ("month", "Mes"), ("day", "Dia"))],
        typed(_text(F.col("Data"))).alias("date_text"),
        typed(_text(F.col("Categoria"))).alias("category"),
        *[typed(F.col(f"n_{src}")).alias(dst)
          for dst, src in (("qty", "QTD"), ("net", "TotalLiq"), ("service", "servico"))],
        F.col("reason"),
    )
    return assessed.select(F.inline(F.array(record)))


def parse_feed(feed: DataFrame) -> FeedParse:
    """Split a feed (feed_id, fetched_at, status_code, body) into lines and quarantine."""
    tagged = tagged_feed(feed)
    return FeedParse(
        lines=tagged.filter(F.col("kind") == "line").select(*LINE_COLUMNS),
        bad_payloads=tagged.filter(F.col("kind") == "payload").select("feed_id", "fetched_at", "reason"),
        bad_records=tagged.filter(F.col("kind") == "record").select("feed_id", "fetched_at", "record_no", "reason"),
    )


# Reference SQL (DuckDB dialect) over the view ``sales_feed``: the usable
# records of usable payloads, typed as ``parse_feed`` types them.
_REC_SQL = """
    SELECT feed_id, fetched_at, record_no,
           rec->'conta' AS conta, rec->'Empresa' AS empresa, rec->'Ano' AS ano, rec->'Mes' AS mes,
           rec->'Dia' AS dia, rec->'Data' AS data, rec->'Categoria' AS categoria,
           rec->'QTD' AS qtd, rec->'TotalLiq' AS totalliq, rec->'servico' AS servico
    FROM {source}"""


def _amount_ok_sql(c: str) -> str:
    return (f"(json_type({c}) IS NULL OR json_type({c}) IN ('NULL', 'UBIGINT', 'BIGINT', 'DOUBLE') "
            f"OR (json_type({c}) = 'VARCHAR' AND regexp_full_match({c}->>'$', '-?[0-9]+(\\.[0-9]+)?')))")


def _int_ok_sql(c: str) -> str:
    return f"(json_type({c}) IS NULL OR json_type({c}) IN ('NULL', 'UBIGINT', 'BIGINT'))"


def _amount_sql(c: str) -> str:
    return f"CAST({c}->>'$' AS DECIMAL(18,4))"


SALES_FEED_INGEST_SQL = f"""
WITH p AS (
    SELECT feed_id, fetched_at,
           CASE WHEN status_code = 200 AND json_valid(body) THEN CAST(body AS JSON) END AS j
    FROM sales_feed),
arrays AS (
    SELECT feed_id, fetched_at, CAST(json_extract(j, '$[*]') AS JSON[]) AS recs FROM p
    WHERE json_type(j) = 'ARRAY'),
good_arrays AS (
    SELECT * FROM arrays
    WHERE coalesce(list_bool_and(list_transform(recs, lambda r: json_type(r) = 'OBJECT')), true)),
array_recs AS (
    SELECT feed_id, fetched_at, CAST(generate_subscripts(recs, 1) - 1 AS INT) AS record_no,
           unnest(recs) AS rec
    FROM good_arrays),
objects AS (
    SELECT feed_id, fetched_at, j,
           list_transform(json_keys(j), lambda k: json_type(j, '$."' || k || '"')) AS types,
           list_transform(json_keys(j), lambda k: json_array_length(j, '$."' || k || '"')) AS lens
    FROM p WHERE json_type(j) = 'OBJECT'),
good_objects AS (
    SELECT feed_id, fetched_at, j, coalesce(list_max(lens), 0) AS n FROM objects
    WHERE coalesce(list_bool_and(list_transform(types, lambda t: t = 'ARRAY')), true)
      AND len(list_distinct(lens)) <= 1),
object_recs AS (
    SELECT feed_id, fetched_at, CAST(i AS INT) AS record_no,
           json_object('conta', j->'conta'->(i::INT), 'Empresa', j->'Empresa'->(i::INT),
                       'Ano', j->'Ano'->(i::INT), 'Mes', j->'Mes'->(i::INT), 'Dia', j->'Dia'->(i::INT),
                       'Data', j->'Data'->(i::INT), 'Categoria', j->'Categoria'->(i::INT),
                       'QTD', j->'QTD'->(i::INT), 'TotalLiq', j->'TotalLiq'->(i::INT),
                       'servico', j->'servico'->(i::INT)) AS rec
    FROM (SELECT *, unnest(range(CAST(n AS BIGINT))) AS i FROM good_objects)),
recs AS ({_REC_SQL.format(source="(SELECT * FROM array_recs UNION ALL SELECT * FROM object_recs)")})
SELECT feed_id, fetched_at, record_no,
       CASE WHEN json_type(conta) = 'VARCHAR' THEN conta->>'$'
            WHEN json_type(conta) IN ('UBIGINT', 'BIGINT') THEN conta->>'$'
            WHEN json_type(conta) = 'DOUBLE' THEN CAST(CAST(conta->>'$' AS DECIMAL(38,0)) AS VARCHAR)
       END AS check_id,
       empresa->>'$' AS company,
       CAST(ano->>'$' AS INT) AS year, CAST(mes->>'$' AS INT) AS month, CAST(dia->>'$' AS INT) AS day,
       data->>'$' AS date_text, categoria->>'$' AS category,
       {_amount_sql('qtd')} AS qty, {_amount_sql('totalliq')} AS net, {_amount_sql('servico')} AS service
FROM recs
WHERE {_amount_ok_sql('qtd')} AND {_amount_ok_sql('totalliq')} AND {_amount_ok_sql('servico')}
  AND {_int_ok_sql('ano')} AND {_int_ok_sql('mes')} AND {_int_ok_sql('dia')}
"""


_KEY_EQ = " AND ".join(f"r.{c} IS NOT DISTINCT FROM w.{c}" for c in ("company", "check_id", "year", "month", "day"))

# The records of each check-day group's latest payload.
FEED_CURRENT_VERSIONS_SQL = f"""
WITH r AS ({SALES_FEED_INGEST_SQL}),
w AS (SELECT company, check_id, year, month, day, arg_max(feed_id, (fetched_at, feed_id)) AS win
      FROM r GROUP BY company, check_id, year, month, day)
SELECT r.* FROM r JOIN w ON {_KEY_EQ} AND r.feed_id = w.win
"""

# The snapshot with every group the feed holds replaced by its current version.
CHECK_LINES_UPSERT_SQL = f"""
WITH cur AS ({FEED_CURRENT_VERSIONS_SQL}),
k AS (SELECT DISTINCT company, check_id, year, month, day FROM cur)
SELECT r.check_id, r.company, r.year, r.month, r.day, r.date_text, r.category, r.qty, r.net, r.service
FROM check_lines r WHERE NOT EXISTS (SELECT 1 FROM k w WHERE {_KEY_EQ})
UNION ALL
SELECT check_id, company, year, month, day, date_text, category,
       CAST(qty AS DOUBLE), CAST(net AS DOUBLE), CAST(service AS DOUBLE)
FROM cur
"""

# Valid records by days between sale date and fetch date.
FEED_LATENESS_PROFILE_SQL = f"""
WITH r AS ({SALES_FEED_INGEST_SQL}),
d AS (SELECT feed_id, CAST(fetched_at AS DATE)
                 - CAST(try_strptime(printf('%04d-%02d-%02d', year, month, day), '%Y-%m-%d') AS DATE) AS lateness_days
      FROM r WHERE year BETWEEN 1 AND 9999 AND month IS NOT NULL AND day IS NOT NULL)
SELECT CAST(lateness_days AS INT) AS lateness_days, count(*) AS records, count(DISTINCT feed_id) AS payloads
FROM d WHERE lateness_days IS NOT NULL GROUP BY 1
"""

# Guests and net per company, day and partner over the feed's current versions.
FEED_PARTNER_DAILY_SQL = f"""
SELECT company, year, month, day, category AS partner,
       CAST(coalesce(sum(qty), 0) AS DOUBLE) AS pax, CAST(coalesce(sum(net), 0) AS DOUBLE) AS net
FROM ({FEED_CURRENT_VERSIONS_SQL})
WHERE category IN ('Venda própria', 'Laçador', 'Tche', 'Prime')
  AND company IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL
GROUP BY 1, 2, 3, 4, 5
"""


# Days of January 2026 without a fetch from 18:00 on.
FEED_REFETCH_LIST_SQL = f"""
WITH r AS (SELECT company, fetched_at, CAST(try_strptime(printf('%04d-%02d-%02d', year, month, day), '%Y-%m-%d') AS DATE) AS sale_date
           FROM ({SALES_FEED_INGEST_SQL})),
c AS (SELECT company FROM check_lines WHERE company IS NOT NULL UNION SELECT company FROM r WHERE company IS NOT NULL),
g AS (SELECT company, CAST(unnest(generate_series(DATE '2026-01-01', DATE '2026-01-31', INTERVAL 1 DAY)) AS DATE) AS sale_date FROM c),
d AS (SELECT company, sale_date, count(*) AS records, max(fetched_at) AS last_fetched_at,
             bool_or(CAST(fetched_at AS DATE) = sale_date AND hour(fetched_at) >= 18) AS closed FROM r GROUP BY ALL)
SELECT g.company, g.sale_date, coalesce(d.records, 0) AS records, d.last_fetched_at
FROM g LEFT JOIN d ON g.company = d.company AND g.sale_date = d.sale_date WHERE NOT coalesce(d.closed, false)
"""


def live_target_attainment_sql() -> str:
    """January 2026 attainment per company over the upserted check lines."""
    body = attainment_sql(("company", "year", "month"))
    body = body.replace("FROM check_lines", "FROM (" + CHECK_LINES_UPSERT_SQL + ") AS upserted", 1)
    return f"SELECT * FROM ({body}) WHERE year = 2026 AND month = 1"


LIVE_TARGET_ATTAINMENT_SQL = live_target_attainment_sql()
