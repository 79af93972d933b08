"""Batch jobs over the sales feed that write tables.

``ingest_feed`` parses the feed once and writes typed lines and quarantine
rows in one table partitioned by ``kind`` (the layout the feed stream
writes too).  ``merge_feed`` brings the check lines up to date with such lines,
and ``refresh`` the monthly partner scorecards as well; ``keep_history`` keeps
every version of each check instead.  All rewrite only the months that change
and publish them in one step (see ``sources.editions``).
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from comanda.model import CHECK_LINES_SCHEMA, SALES_FEED_SCHEMA
from comanda.operators.history import line_history
from comanda.operators.partners import partner_scorecard
from comanda.operators.versions import newer_versions, replace_groups_by_day
from comanda.sources.editions import Edition, Editions, in_months, months_of
from comanda.sources.feed import LINE_COLUMNS, tagged_feed
from comanda.sources.tables import by_fetch

PERIOD = ("company", "year", "month")
#: Check lines with the payload they came from, which is null for lines that no feed has replaced.
VERSIONED_SCHEMA = T.StructType([*CHECK_LINES_SCHEMA, SALES_FEED_SCHEMA["fetched_at"], SALES_FEED_SCHEMA["feed_id"]])


def ingest_feed(feed: DataFrame, out_dir: str, mode: str = "errorifexists") -> None:
    """Parse the feed once; write lines and quarantine rows partitioned by ``kind``."""
    tagged_feed(by_fetch(feed)).write.mode(mode).partitionBy("kind").parquet(out_dir)


def _ingested(spark: SparkSession, out_dir: str) -> DataFrame:
    schema = tagged_feed(spark.createDataFrame([], SALES_FEED_SCHEMA)).schema
    return spark.read.schema(schema).parquet(out_dir)


def ingested_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """Typed lines of an ingested feed table."""
    return _ingested(spark, out_dir).filter(F.col("kind") == "line").select(*LINE_COLUMNS)


def ingested_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """Unusable payloads (``kind`` payload) and records (``kind`` record) with their reasons."""
    return (_ingested(spark, out_dir).filter(F.col("kind") != "line")
            .select("kind", "feed_id", "fetched_at", "record_no", "reason"))


def merge_feed(tables: Editions, records: DataFrame) -> dict:
    """Stage the months of ``check_lines`` that the feed's records change; publish the result to apply it.

    Lines keep the payload they came from, so payloads that arrive late or once more change nothing,
    and then nothing is staged.  ``records`` are read more than once: give lines that are stored, not still to
    be parsed.
    """
    edition = tables.newest()
    known = tables.table("check_lines", VERSIONED_SCHEMA, months_of(records), edition)
    fresh = newer_versions(records, known.filter("feed_id is not null")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        months = months_of(fresh)
        if not months:
            return {}
        lines = replace_groups_by_day(known.filter(in_months(months)), fresh)
        return {"check_lines": tables.stage_gathered("check_lines", lines)}
    finally:
        fresh.unpersist()


def _stored_lines(tables: Editions, feed: DataFrame) -> DataFrame:
    """The feed's typed lines, read back from where they and what was set aside are kept (see ``set_aside``)."""
    run = f"{tables.root}/ingest/run=r{uuid.uuid4().hex[:12]}"
    ingest_feed(feed, run)
    return ingested_lines(tables.spark, run)


def set_aside(tables: Editions) -> DataFrame:
    """Unusable payloads and records of all runs so far; what a repeated run met again is listed once."""
    return ingested_quarantine(tables.spark, f"{tables.root}/ingest").distinct()


def upsert(tables: Editions, feed: DataFrame) -> DataFrame:
    """Ingest a feed, merge it into the check lines, publish them and return the whole table."""
    tables.publish(merge_feed(tables, _stored_lines(tables, feed)))
    return tables.table("check_lines", CHECK_LINES_SCHEMA)


def scorecards(lines: DataFrame) -> DataFrame:
    """The partner scorecard of every company and month, checks formed inside each."""
    return partner_scorecard(lines.dropna(subset=list(PERIOD)), keys=PERIOD)


def refresh(tables: Editions, feed: DataFrame) -> DataFrame:
    """The nightly job: ingest a feed, merge it, and bring the monthly scorecards up to date.

    Returns, for every company and month that the feed mentions and every partner, check gross, own
    net and guests before and after, and whether the month is new.  Lines and scorecards are
    published together; if the job fails before, both stay as they were.  The first run makes the
    scorecards of all months.
    """
    records = _stored_lines(tables, feed)
    schema = scorecards(tables.spark.createDataFrame([], CHECK_LINES_SCHEMA)).schema
    before = tables.newest()
    if "scorecards" not in before:
        tables.publish({"scorecards": tables.stage("scorecards", scorecards(tables.table("check_lines", CHECK_LINES_SCHEMA)))})
        before = tables.newest()
    staged = merge_feed(tables, records)
    if staged:
        months = list(staged["check_lines"])
        lines = tables.table("check_lines", CHECK_LINES_SCHEMA, months, staged)
        staged["scorecards"] = tables.stage("scorecards", scorecards(lines))
        tables.publish(staged)
    return _changes(tables, records, schema, before)


def _changes(tables: Editions, records: DataFrame, schema: T.StructType, before: Edition) -> DataFrame:
    """Scorecard figures of an older edition beside today's, for the periods that the records mention."""
    touched = records.select(*PERIOD).dropna().distinct()
    months = months_of(touched)
    old, new = (tables.table("scorecards", schema, months, edition).select(
        *PERIOD, "partner", *[F.col(c).alias(f"{c}_{when}") for c in ("check_gross", "own_net", "own_qty")], F.lit(True).alias(when))
        for edition, when in ((before, "before"), (None, "after")))
    return touched.join(new, list(PERIOD)).join(old, [*PERIOD, "partner"], "left").select(
        *PERIOD, "partner", F.col("before").isNull().alias("is_new"),
        *[f"{c}_{when}" for c in ("check_gross", "own_net", "own_qty") for when in ("before", "after")])


def keep_history(tables: Editions, feed: DataFrame) -> DataFrame:
    """Ingest a feed, bring the ``history`` of all checks up to date and return it (see ``operators.history``).

    The lines of each payload are kept in ``payload_lines`` and published with the history, so a
    payload that arrives late finds its place between others, and one that arrives again changes
    nothing.  The first run covers all months, later ones those of new payloads.
    """
    records, edition = _stored_lines(tables, feed), tables.newest()
    known = tables.table("payload_lines", records.schema, months_of(records), edition)
    fresh = records.join(known.select("feed_id").distinct(), "feed_id", "left_anti").select(*records.columns)
    months = months_of(fresh)
    staged = {}
    if months:
        before = tables.table("payload_lines", records.schema, months, edition)
        staged["payload_lines"] = tables.stage("payload_lines", before.unionByName(fresh))
    touched = months if "history" in edition else None
    snapshot = tables.table("check_lines", CHECK_LINES_SCHEMA, touched, {})
    payloads = tables.table("payload_lines", records.schema, touched, {**edition, **_joined(edition, staged)})
    history = line_history(snapshot, payloads)
    if touched is None or months:
        staged["history"] = tables.stage_gathered("history", history)
        tables.publish(staged)
    return tables.table("history", history.schema)


def _joined(edition: Edition, staged: Edition) -> dict:
    """The months of staged tables, with those that an edition has besides."""
    return {table: {**edition.get(table, {}), **months} for table, months in staged.items()}
