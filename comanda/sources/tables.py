"""Readers of the landed tables, always with a declared schema."""

from __future__ import annotations

import logging
import math
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from comanda.model import CHECK_LINES_SCHEMA, DAILY_TARGETS_SCHEMA, SALES_FEED_SCHEMA

log = logging.getLogger(__name__)

#: About as many rows as one task should hold at a time.
ROWS_PER_TASK = 1_000_000
#: Fetches that one task parses: a fetch brings many lines at once.
FETCHES_PER_TASK = 2_500


def table_path(data_dir: str, name: str) -> str:
    """Location of a named Parquet table inside a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A Parquet table (plain or partitioned by some of its columns) in the declared column order."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def read_check_lines(spark: SparkSession, path: str) -> DataFrame:
    """Check lines (one row per line of a check) with their declared schema."""
    return read_table(spark, path, CHECK_LINES_SCHEMA)


def read_daily_targets(spark: SparkSession, path: str) -> DataFrame:
    """Rows of the daily targets sheet, target still raw text."""
    return read_table(spark, path, DAILY_TARGETS_SCHEMA)


def read_sales_feed(spark: SparkSession, path: str) -> DataFrame:
    """One row per fetch of the sales endpoint with its raw response body.

    Parsing bodies is the costly step, so a feed stored in fewer splits than
    the cluster has cores is spread first (a no-op for a many-file feed).
    """
    return spread(read_table(spark, path, SALES_FEED_SCHEMA))


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a frame over the default parallelism when it has fewer partitions."""
    target = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df


def tasks_for(df: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> int:
    """Number of tasks that share a table's rows, so that what one of them holds doesn't grow with the table.

    Counts the rows, for which a plain Parquet table is not read beyond its footers.
    """
    return max(df.sparkSession.sparkContext.defaultParallelism, math.ceil(df.count() / rows_per_task))


def by_fetch(feed: DataFrame) -> DataFrame:
    """A feed dealt out by fetch, so that the lines a task parses and sorts for writing don't grow with the feed.

    How many tasks share it depends on its size, not on the files it is stored in.
    """
    return feed.repartition(tasks_for(feed, FETCHES_PER_TASK), "feed_id")


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def scan_or_empty(spark: SparkSession, path: str, schema: StructType = CHECK_LINES_SCHEMA) -> DataFrame:
    """Read a Parquet table, or an empty one of the same schema when the path is missing.

    A missing path logs a warning naming it; any other read error still fails.
    """
    if not _path_exists(spark, path):
        log.warning("no table at %s; continuing with an empty table", path)
        return spark.createDataFrame([], schema)
    return read_table(spark, path, schema)


# Reference SQL (DuckDB dialect): a present path gives back the whole table.
SCAN_OR_EMPTY_SQL = "SELECT * FROM check_lines"
