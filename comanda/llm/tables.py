"""Reading the corpus tables, and results kept between the jobs of one operator."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

import comanda
from comanda.session import scratch_dir


def importable(spark: SparkSession) -> None:
    """Lets Python workers import this package from where the driver has it.

    On machines without that folder, send the package with ``--py-files`` or install it.
    """
    folder = os.path.dirname(os.path.dirname(os.path.abspath(comanda.__file__)))
    paths = [p for p in spark.sparkContext.environment.get("PYTHONPATH", "").split(os.pathsep) if p]
    if folder not in paths:
        spark.sparkContext.environment["PYTHONPATH"] = os.pathsep.join([*paths, folder])


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """A table of the data folder."""
    importable(spark)
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the cluster's shared checkpoint folder and read back.

    Cuts the lineage, so that a lost executor costs no more than the tasks it was running.
    """
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
