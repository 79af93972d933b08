"""Mixing sources to target weights by Poisson replication.

A source with more text than its share is thinned and one with less is repeated.  How often a
document appears is a Poisson number whose mean is its source's repetition rate.  The number is
found by inverting the distribution at a point in [0, 1) that hashing the document gives, so the
same corpus and seed always make the same mixture, whatever the partitioning.

A high mean is split into draws of mean ``PART`` and one for the rest, each with a point of its own;
their sum is distributed as one draw would be.  So no table of chances grows with the rate.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comanda.llm.rows import doc_key, text_tag

#: The largest mean of one draw.
PART = 64

def repetition_rates(docs: DataFrame, weights: Mapping[str, float], others: float) -> DataFrame:
    """source, weight, size (characters) and rate for each named source, and for all others as null.

    Rates keep the corpus as large as it is: share times all characters, over the source's own.
    Weights are scaled to add up to 1 over the sources that are there.  A source whose texts are
    all empty has rate 1.
    """
    named = F.when(F.col("source").isin(*weights), F.col("source"))
    sizes = docs.groupBy(named.alias("source")).agg(F.sum(F.length(F.coalesce("text", F.lit("")))).alias("size"))
    weight = F.lit(float(others))
    for source, share in weights.items():
        weight = F.when(F.col("source") == source, float(share)).otherwise(weight)
    found = sizes.withColumn("weight", weight)
    total = found.where("size > 0").agg(F.sum("size").alias("all_size"), F.sum("weight").alias("all_weight"))
    rate = F.col("weight") / F.col("all_weight") * F.col("all_size") / F.col("size")
    return (found.join(F.broadcast(total), how="cross")
            .select("source", "weight", "size", F.when(F.col("size") > 0, rate).otherwise(1.0).alias("rate")))


def mixed(docs: DataFrame, weights: Mapping[str, float], others: float, seed: int = 0) -> DataFrame:
    """The rows of ``docs``, each as often as its source's rate and its own hash say, in random order.

    ``weights`` gives the target share of the text by source; all sources not named, null
    included, share ``others``.  A null text counts as empty.  Columns stay as they are.  Rows that repeat id and text are
    drawn alike.  An empty table gives an empty one.
    """
    parts = F.floor(F.col("rate") / PART).cast("int")
    rates = repetition_rates(docs, weights, others).withColumn("parts", parts).select(
        F.coalesce("source", F.lit("")).alias("kind"), F.col("source").isNull().alias("other"), "parts",
        _poisson(F.lit(float(PART))).alias("of_part"), _poisson(F.col("rate") - F.col("parts") * PART).alias("of_rest"))
    named = F.col("source").isin(*weights)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), doc_key().alias("doc"), text_tag().alias("tag"),
                       F.when(named, F.col("source")).otherwise("").alias("kind"), (~F.coalesce(named, F.lit(False))).alias("other"))
    # One row for each weight, so the broadcast is as small as the list of weights.
    drawn = rows.join(F.broadcast(rates), ["kind", "other"])
    drawn = drawn.select("*", F.explode(F.sequence(F.lit(0), "parts")).alias("part"))
    point = F.pmod(F.xxhash64("doc", "tag", F.lit(seed), "part"), F.lit(1 << 52)) / float(1 << 52)
    drawn = drawn.withColumn("point", point)
    chances = F.when(F.col("part") < F.col("parts"), F.col("of_part")).otherwise(F.col("of_rest"))
    count = F.size(F.filter(chances, lambda below: below <= F.col("point")))
    copies = drawn.select("row", "point", F.explode(F.sequence(F.lit(0), count)).alias("copy")).where("copy > 0")
    place = F.xxhash64("point", "copy", F.lit(seed))
    return (copies.select("row", place.alias("place")).repartition("place")
            .sortWithinPartitions(F.xxhash64("place")).select("row.*"))


def _poisson(rate: Column) -> Column:
    """P(X <= k) for k = 0, 1, ... up to where it is 1 for any practical purpose; rates are up to ``PART``."""
    last = F.ceil(rate + 12 * F.sqrt(rate) + 20).cast("int")
    start = F.struct((-rate).alias("log"), F.array(F.exp(-rate)).alias("sums"))

    def step(so_far: Column, k: Column) -> Column:
        log = so_far["log"] + F.log(rate) - F.log(k.cast("double"))
        return F.struct(log.alias("log"), F.concat(so_far["sums"], F.array(F.element_at(so_far["sums"], -1) + F.exp(log))).alias("sums"))

    sums = F.aggregate(F.sequence(F.lit(1), last), start, step, lambda done: done["sums"])
    return F.when(rate > 0, sums).otherwise(F.array().cast("array<double>"))
