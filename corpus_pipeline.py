"""From raw documents to training sequences, in five stages.

Each stage takes (spark, docs, data folder) and works on all that the one before it kept; its
result is written to the shared checkpoint folder and read back as the next one's documents.
All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comanda.llm import mixing, packing, quality_rules, queries, simhash, suffix_dedup
from comanda.llm.tables import importable, read, stored


def clean(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that fail the quality rules, and the failing lines of the others."""
    return quality_rules.cleaned(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    importable(spark)
    return simhash.without_near_duplicates(docs, shingle=3, radius=2)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cuts passages of 100 bytes and more that an earlier document has, too."""
    importable(spark)
    return suffix_dedup.without_repeats(docs, length=100)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeats and thins documents until the sources have their target weights."""
    return mixing.mixed(docs, queries.SOURCE_WEIGHTS, queries.OTHER_SOURCES)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Packs the documents into training sequences."""
    importable(spark)
    pieces = packing.packed(docs, queries.tokenizer_file(), queries.END_ID)
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_rules", clean),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the folder's documents."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name)
    return stored(STAGES[-1][1](spark, docs, data_dir), STAGES[-1][0])
