"""The operators over a folder of Parquet tables, with production parameters.

Each function takes (spark, data folder) and covers the whole of its tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comanda.llm import lm_scoring, middle_out, mixing, nearest, packing, quality_rules, secret_scan, simhash, suffix_dedup, toxicity
from comanda.llm.tables import read, stored

#: Shares of the mixture's text: the largest source is held to a fifth, two others are raised to a tenth.
SOURCE_WEIGHTS = {"src0": 0.2, "src1": 0.1, "src2": 0.1}
OTHER_SOURCES = 0.6
#: The id that ends each document.
END_ID = 2


def tokenizer_file() -> str:
    """The word tokenizer in the folder that TOKENIZER_DIR names, the same on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What exact deduplication of passages of 100 bytes and more leaves of each document."""
    cut = suffix_dedup.remove_repeats(read(spark, data_dir, "documents").select("doc_id", "text"), length=100)
    return cut.select(
        "rest.doc_id", "n_bytes",
        F.aggregate("removed", F.lit(0).cast("long"), lambda a, run: a + run["size"]).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2(F.coalesce("kept", F.lit(b"")), 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups: SimHash over three-word shingles, two bits apart at most."""
    found = simhash.near_duplicates(read(spark, data_dir, "documents"), shingle=3, radius=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents mixed to the target weights of their sources."""
    return mixing.mixed(read(spark, data_dir, "documents"), SOURCE_WEIGHTS, OTHER_SOURCES)


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the line-first quality rules for each document."""
    return quality_rules.measured(read(spark, data_dir, "documents")).select(
        "rest.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "lines_cut")


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents as pieces of training sequences of 4096 tokens."""
    pieces = packing.packed(read(spark, data_dir, "documents"), tokenizer_file(), END_ID)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is under a bigram model of the whole corpus."""
    return lm_scoring.backoff_scores(read(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document; a quarter of the labels is held out from learning."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labels = toxicity.chosen(read(spark, data_dir, "labels").where(~held_out).select("doc_id", "toxic"))
    labelled = docs.join(labels, "doc_id")
    lexicon = toxicity.learnt_lexicon(labelled)
    exceptions = toxicity.learnt_exceptions(labelled, lexicon)
    densities = stored(toxicity.lexicon_density(docs, lexicon, exceptions), "densities")
    offset, slope = toxicity.calibrated(densities, labels)
    score = 1 / (1 + F.exp(-(offset + slope * F.col("density"))))
    return densities.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), score.alias("score"),
                            (score >= 0.3).cast("int").alias("predicted"), "density")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = read(spark, data_dir, "embeddings").select("vec_id", nearest.scaled("embedding").alias("vector"))
    return nearest.top_k(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds secrets: those of a known form counted by kind, and all as kind:start:end."""
    found = secret_scan.secret_spans(read(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    of_kind = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    formal = F.filter("spans", lambda s: s["kind"].isin(*secret_scan.FORMS))
    return found.select("doc_id", *map(of_kind, secret_scan.FORMS), F.sha2(listed(formal), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def middle_out_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each document is rearranged for learning to fill gaps, with digests of the result and of the text rebuilt from it."""
    made = middle_out.rearranged(read(spark, data_dir, "documents"))
    return made.select("doc_id", F.col("n_lines").alias("n"), "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(middle_out.restored(), 256).alias("restored_sha256"))
