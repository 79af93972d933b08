"""Tables that are replaced month by month and published together.

Each table lies under one root in folders ``<table>/year=/month=/run=``.  An edition is a small
file that names the run which wrote each month.  A job writes the months it changes into folders
of its own, and then publishes them, for all its tables at once, by renaming the next edition into
place.  Readers take the newest edition.  So a job that fails leaves the tables as they were, a
reader keeps the folders it began with, and months that no one touches are never written again.

One job may publish at a time.  Months that were replaced stay on disk; no edition but older
ones names them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from comanda.sources.tables import read_table

Month = tuple[int | None, int | None]
Edition = Mapping[str, Mapping[Month, str]]

_NONE = "__HIVE_DEFAULT_PARTITION__"


def months_of(df: DataFrame) -> list[Month]:
    """The months in which a table has rows, null ones included."""
    return [(r.year, r.month) for r in df.select("year", "month").distinct().collect()]


def in_months(months: Iterable[Month]) -> Column:
    """Rows of the given months; Parquet scans skip the others."""
    same = [F.col("year").eqNullSafe(year) & F.col("month").eqNullSafe(month) for year, month in months]
    return reduce(Column.__or__, same, F.lit(False))


class Editions:
    """The tables under ``root``.

    ``bases`` names Parquet tables (by path) that some of them start from: a month is read from
    there until a run has replaced it, and the base itself is never changed.
    """

    def __init__(self, spark: SparkSession, root: str, bases: Mapping[str, str] | None = None) -> None:
        self.spark, self.root, self.bases = spark, root.rstrip("/"), dict(bases or {})
        self._hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
        self._files = self._path("").getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _path(self, name: str):
        return self._hadoop.Path(f"{self.root}/{name}")

    def _numbers(self) -> list[int]:
        found = self._files.globStatus(self._path("editions/*.json")) or []
        return sorted(int(status.getPath().getName().removesuffix(".json")) for status in found)

    def newest(self) -> Edition:
        """Which run wrote each replaced month of each table; empty before the first edition."""
        numbers = self._numbers()
        if not numbers:
            return {}
        text = self.spark.read.text(f"{self.root}/editions/{numbers[-1]:08d}.json", wholetext=True).first().value
        return {table: {(year, month): run for year, month, run in months} for table, months in json.loads(text).items()}

    def table(self, name: str, schema: StructType, months: Iterable[Month] | None = None, edition: Edition | None = None) -> DataFrame:
        """A table as of an edition, the newest unless given; only some months of it where these are named."""
        runs = (self.newest() if edition is None else edition).get(name, {})
        wanted = runs if months is None else set(months) & set(runs)
        parts = []
        if name in self.bases:
            base = read_table(self.spark, self.bases[name], schema)
            base = base if months is None else base.filter(in_months(months))
            parts.append(base.filter(~in_months(runs)) if runs else base)
        if wanted:
            folders = [f"{self.root}/{name}/year={_text(y)}/month={_text(m)}/run={runs[y, m]}" for y, m in wanted]
            parts.append(self.spark.read.schema(schema).option("basePath", f"{self.root}/{name}").parquet(*folders)
                         .select(*schema.fieldNames()))
        return reduce(DataFrame.unionByName, parts) if parts else self.spark.createDataFrame([], schema)

    def stage(self, name: str, months: DataFrame) -> dict[Month, str]:
        """Write whole months of a table where no reader looks yet; what it returns can be published."""
        # Gathers each month for writing, but cuts large ones and joins small ones, so files come out of a good size.
        return self.stage_gathered(name, months.hint("rebalance", "year", "month"))

    def stage_gathered(self, name: str, months: DataFrame) -> dict[Month, str]:
        """``stage`` for rows that are gathered by month already: they are written without a shuffle."""
        run = f"r{uuid.uuid4().hex[:12]}"
        months.withColumn("run", F.lit(run)).write.mode("append").partitionBy("year", "month", "run").parquet(f"{self.root}/{name}")
        found = self._files.globStatus(self._path(f"{name}/year=*/month=*/run={run}"))
        values = [[part.split("=", 1)[1] for part in str(status.getPath()).split("/")[-3:]] for status in found]
        return {tuple(None if v == _NONE else int(v) for v in (year, month)): run for year, month, _ in values}

    def publish(self, staged: Edition) -> None:
        """Make staged months of any number of tables current, all in one step."""
        if not any(staged.values()):
            return
        before, numbers = self.newest(), self._numbers()
        after = {table: {**before.get(table, {}), **staged.get(table, {})} for table in {*before, *staged}}
        text = json.dumps({table: [[*month, run] for month, run in months.items()] for table, months in after.items()})
        draft, final = self._path(f"editions/_{uuid.uuid4().hex}"), self._path(f"editions/{(numbers or [0])[-1] + 1:08d}.json")
        out = self._files.create(draft)
        out.write(text.encode())
        out.close()
        if self._files.exists(final) or not self._files.rename(draft, final):
            raise RuntimeError(f"another job has published {final}")


def _text(value: int | None) -> str:
    return _NONE if value is None else str(value)
