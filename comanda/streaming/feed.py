"""Structured Streaming over the landed sales feed.

Payloads land as files (Parquet rows of feed_id, fetched_at, status_code,
body) in a landing folder.  Three streaming jobs read them:

* ``start_feed_landing`` parses each micro-batch into typed lines and
  quarantine rows and appends them to a file sink.  The sink's commit log
  plus the checkpoint make it exactly-once: after a crash or a stop the job
  resumes where it left off, and a replayed batch never shows up twice.
  Nothing is dropped for lateness.  The current check-line table is then a
  merge-on-read view: the snapshot with every check-day group of the landed
  records replaced by its latest version (``current_check_lines``), so a
  trigger costs only its own payloads, never a rewrite of the snapshot.

* ``start_line_updates`` merges each micro-batch into the check lines, so
  that the table itself is current after every trigger.  It rewrites the
  months that changed.  Payloads older than what a group has already, and
  batches that are replayed, change nothing.

* ``start_partner_daily`` sums each payload's lines per check-day group and
  partner and appends the sums to a table.  Reading the newest version of
  every group gives the running figures, corrected when late or newer
  versions arrive; an older payload arriving after a newer one changes
  nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from comanda.functions.numeric import from_units, sum_units
from comanda.model import DEFAULT_TAXONOMY, GROUP_KEY, MONTHS as MONTH_NAMES, SALES_FEED_SCHEMA, Taxonomy
from comanda.operators.targets import target_attainment_by_period
from comanda.operators.versions import merge_into_snapshot
from comanda.plans.feed_ingest import ingested_lines, ingested_quarantine, upsert
from comanda.sources.editions import Editions
from comanda.sources.feed import parse_feed, tagged_feed
from comanda.sources.tables import by_fetch

CHECK_DAY_COLUMNS = (*GROUP_KEY, "fetched_at", "feed_id", "partners")
CHECK_DAY_SCHEMA = ("company string, check_id string, year int, month int, day int, fetched_at timestamp_ntz, feed_id long, "
                    "partners array<struct<partner string, lines long, pax long, net long>>")


def feed_stream(spark: SparkSession, landing_dir: str, glob: str = "*.parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming DataFrame of landed fetches, oldest files first."""
    reader = spark.readStream.schema(SALES_FEED_SCHEMA).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(landing_dir)


def _trigger(writer, trigger: dict | None):
    return writer.trigger(**(trigger or {"availableNow": True}))


def start_feed_landing(feed: DataFrame, out_dir: str, checkpoint_dir: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Append typed lines and quarantine rows (partitioned by ``kind``) to a file sink."""
    # A stream can't be counted; Spark finds how many tasks suit what each trigger brings.
    dealt = feed.repartition("feed_id")
    writer = (tagged_feed(dealt).writeStream.format("parquet")
              .option("path", out_dir).option("checkpointLocation", checkpoint_dir)
              .partitionBy("kind").outputMode("append"))
    return _trigger(writer, trigger).start()


def landed_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """Typed lines committed so far by the landing stream."""
    return ingested_lines(spark, out_dir)


def landed_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """Unusable payloads and records committed so far, with their reasons."""
    return ingested_quarantine(spark, out_dir)


def current_check_lines(snapshot: DataFrame, lines: DataFrame) -> DataFrame:
    """The snapshot with every landed check-day group replaced by its latest version."""
    return merge_into_snapshot(snapshot, lines)


def start_line_updates(feed: DataFrame, tables: Editions, checkpoint_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Merge each micro-batch into the ``check_lines`` of ``tables``, and publish them."""
    def update(batch: DataFrame, batch_id: int) -> None:
        upsert(Editions(batch.sparkSession, tables.root, tables.bases), batch)

    return _trigger(feed.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint_dir), trigger).start()


def _check_day_sums(feed: DataFrame, tax: Taxonomy) -> DataFrame:
    """One row per check-day group and payload, with what each partner has in it."""
    def of(partner: str, c: str) -> Column:
        return sum_units(F.when(F.col("category") == partner, F.col(c)))

    sums = [F.struct(F.lit(p).alias("partner"), F.count_if(F.col("category") == p).alias("lines"),
                     of(p, "qty").alias("pax"), of(p, "net").alias("net")) for p in tax.partners]
    return parse_feed(feed).lines.groupBy(*GROUP_KEY, "feed_id").agg(
        F.max("fetched_at").alias("fetched_at"), F.array(*sums).alias("partners")).select(*CHECK_DAY_COLUMNS)


def start_partner_daily(feed: DataFrame, out_dir: str, checkpoint_dir: str,
                        tax: Taxonomy = DEFAULT_TAXONOMY, trigger: dict | None = None) -> StreamingQuery:
    """Append each payload's partner sums per check-day group to the table in ``out_dir``.

    A batch that is replayed after a crash appends the same versions again,
    which ``partner_daily_view`` reads as one.
    """
    def append(batch: DataFrame, batch_id: int) -> None:
        _check_day_sums(by_fetch(batch), tax).write.mode("append").parquet(out_dir)

    # Readers find a table even if nothing has landed yet.
    feed.sparkSession.createDataFrame([], CHECK_DAY_SCHEMA).write.mode("append").parquet(out_dir)
    return _trigger(feed.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint_dir), trigger).start()


def partner_daily_view(spark: SparkSession, out_dir: str) -> DataFrame:
    """Guests and net per company, day and partner over the newest version of each check-day group."""
    keys = ["company", "year", "month", "day"]
    versions = spark.read.schema(CHECK_DAY_SCHEMA).parquet(out_dir).dropna(subset=keys)
    newest = versions.groupBy(*GROUP_KEY).agg(F.max_by("partners", F.struct("fetched_at", "feed_id")).alias("partners"))
    found = newest.select(*keys, F.inline("partners")).filter(F.col("lines") > 0)
    total = found.groupBy(*keys, "partner").agg(F.sum("pax").alias("pax"), F.sum("net").alias("net"))
    return total.select(*keys, "partner", from_units("pax").alias("pax"), from_units("net").alias("net"))


def live_target_attainment(snapshot: DataFrame, lines: DataFrame, target_rows: DataFrame,
                           year: int, month: int, tax: Taxonomy = DEFAULT_TAXONOMY) -> DataFrame:
    """Month-to-date attainment per company and partner over the current check lines.

    Check-day groups are keyed by their calendar day, so the snapshot and the
    landed lines are both cut to the month before they are merged; the cut
    reaches the Parquet scans.
    """
    in_month = (F.col("year") == year) & (F.col("month") == month)
    sales = current_check_lines(snapshot.filter(in_month), lines.filter(in_month))
    goals = target_rows.filter((F.col("year") == year) & (F.col("month_name") == F.lit(MONTH_NAMES[month - 1])))
    report = target_attainment_by_period(sales, goals, tax)
    return report.filter(in_month)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` run to drain what has landed; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
