"""Load the target sheet rows into a typed table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from comanda.operators.targets import typed_targets
from comanda.sources.tables import read_daily_targets


def load_targets(spark: SparkSession, sheet_rows_path: str, out_path: str, mode: str = "errorifexists") -> DataFrame:
    """Type the sheet rows (month number from the exact name, unreadable targets as 0) and write them.

    Repeated rows and keys are kept: they add up downstream.  Returns the
    written table.
    """
    typed_targets(read_daily_targets(spark, sheet_rows_path)).write.mode(mode).parquet(out_path)
    return spark.read.parquet(out_path)
