"""Scan folders of landed JSON payload files of check lines.

Each file holds one JSON array of records under the source field names.
The schema is declared, so nothing is inferred.  A file that is not one whole
JSON document, or whose values don't fit the schema, fails the job instead of
losing rows.  Files are read in parallel, each by one task (a multi-line JSON
document cannot be split), and may be compressed, as their names then tell (``.gz``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from comanda.model import MONEY

PAYLOAD_SCHEMA = T.StructType([
    T.StructField("conta", T.StringType()),
    T.StructField("Empresa", T.StringType()),
    T.StructField("Ano", T.IntegerType()),
    T.StructField("Mes", T.IntegerType()),
    T.StructField("Dia", T.IntegerType()),
    T.StructField("Data", T.StringType()),
    T.StructField("Categoria", T.StringType()),
    T.StructField("QTD", MONEY),
    T.StructField("TotalLiq", MONEY),
    T.StructField("servico", MONEY),
])

RENAMES = (("conta", "check_id"), ("Empresa", "company"), ("Ano", "year"), ("Mes", "month"),
           ("Dia", "day"), ("Data", "date_text"), ("Categoria", "category"), ("QTD", "qty"),
           ("TotalLiq", "net"), ("servico", "service"))


def sealed_json(text: str) -> Column:
    """``text`` parsed as the first item of an array whose second is the text's own hash; null if that is no JSON.

    Spark's parser stops behind the first value and ignores what follows.  With the seal behind
    it, nothing can follow unnoticed: see ``is_whole``.
    """
    return F.try_parse_json(F.concat(F.lit("["), F.col(text), F.lit(","), F.xxhash64(text), F.lit("]")))


def is_whole(sealed: str, text: str) -> Column:
    """Whether ``text`` is one whole JSON document, given its ``sealed_json``."""
    return F.coalesce(F.try_variant_get(F.col(sealed), "$[1]", "bigint") == F.xxhash64(text), F.lit(False))


def _refuse_empty_files(spark: SparkSession, path: str, glob: str) -> None:
    """Fail on files without any bytes, which Spark never opens.  Reads the folder's listing only."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    folder, wanted = hadoop.Path(path), hadoop.GlobFilter(glob)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(folder, True)
    while files.hasNext():
        file = files.next()
        if not file.getLen() and wanted.accept(file.getPath()):
            raise ValueError(f"not a valid JSON document, as it is empty: {file.getPath()}")


def scan_sales_json(spark: SparkSession, path: str, glob: str = "*.json") -> DataFrame:
    """Typed check lines from every JSON payload file under ``path``."""
    _refuse_empty_files(spark, path, glob)
    files = (spark.read.option("recursiveFileLookup", "true")
             .option("pathGlobFilter", glob)
             .text(path, wholetext=True)
             .select(F.col("_metadata.file_path").alias("path"), "value"))
    sealed = files.select("path", "value", sealed_json("value").alias("sealed"))
    checked = F.when(is_whole("sealed", "value"), F.col("value")).otherwise(
        F.raise_error(F.concat(F.lit("not a valid JSON document: "), F.col("path"))))
    records = F.from_json(checked, T.ArrayType(PAYLOAD_SCHEMA), {"mode": "FAILFAST"})
    raw = sealed.select(F.inline(records))
    return raw.select(*[F.col(src).alias(dst) for src, dst in RENAMES])
