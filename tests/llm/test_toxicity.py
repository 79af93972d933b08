"""Words against stems, exception phrases and the bound on labels.  All insults and labels are made up."""

from __future__ import annotations

import os
import zlib

from comanda.llm import queries, toxicity

SCHEMA = "doc_id long, text string, toxic int"


def densities(spark, texts, lexicon, exceptions=()):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r.density > 0 for r in toxicity.lexicon_density(docs, lexicon, exceptions).orderBy("doc_id").collect()]


def test_exceptions_excuse_every_word_inside_and_none_beyond(spark):
    texts = ["a blue zorgle", "blue  ZORGLE!", "zorgle bird", "zorgle birdbrain", "zorgle", "blue zorgle zorgle", "sky blue"]
    found = densities(spark, texts, {"zorg": 2.0}, ["blue zorgle", "zorgle bird"])
    assert found == [False, False, False, True, True, True, False]


def test_known_words_count_for_themselves(spark):
    assert densities(spark, ["zorgon", "zorgle", "zorg"], {"zorg": 2.0, "zorgon ": 0.0}) == [False, True, True]


def test_harmless_words_and_phrases_are_learnt(spark):
    rows = [(i, f"the river zorgle{'s' * (i % 2)} and stones {i}", 1) for i in range(100)]
    rows += [(i, "the river and a blue zorgle stone" if i % 4 == 0 else f"the river and stones {i}", 0) for i in range(100, 2000)]
    labelled = spark.createDataFrame(rows, SCHEMA)
    lexicon = toxicity.learnt_lexicon(labelled.where("text not like '%blue%' or doc_id < 150"))
    assert lexicon["zorgle "] > 0 and "river " not in lexicon
    exceptions = toxicity.learnt_exceptions(labelled, lexicon)
    assert set(exceptions) == {"blue zorgle", "zorgle stone"}
    assert densities(spark, ["a blue zorgle stone", "a zorgle"], lexicon, exceptions) == [False, True]
    assert toxicity.learnt_exceptions(labelled, {}) == toxicity.learnt_exceptions(labelled.where("toxic = 0"), lexicon) == []


def test_chosen_labels_are_bounded(spark):
    labels = spark.range(20_000).withColumnRenamed("id", "doc_id")
    assert 900 < toxicity.chosen(labels, 1000).count() < 1100
    assert toxicity.chosen(labels).count() == 20_000 and toxicity.chosen(labels.limit(0)).count() == 0


def test_scores_of_the_tables(spark, data_root):
    folder = os.path.join(data_root, "odd")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    found = queries.toxicity_scores(spark, folder).collect()
    assert {r.doc_id for r in found} == texts.keys() and len(found) == spark.read.parquet(f"{folder}/documents.parquet").count()
    for row in found:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
