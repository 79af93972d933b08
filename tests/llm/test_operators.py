"""The text operators against brute-force versions, on small rows that include odd ones."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from comanda.llm import (chat, lm_scoring, mixing, nearest, packing, quality_rules, simhash, suffix_dedup, toxicity,
                         url_filter)
from comanda.llm.components import components
from comanda.llm.tokens import WordTokenizer

#: Extra columns have names that operators use themselves.
SCHEMA = "doc_id long, text string, source string, n_chars long, kept boolean, spans string, doc long"


def _row(doc_id, text, source="a"):
    return (doc_id, text, source, len(text or ""), True, "x", 7)


@pytest.fixture(scope="module")
def texts():
    """Made-up prose with shared passages, near copies, and odd rows."""
    pick = random.Random(5)
    word = lambda: "".join(pick.choice(["ra", "ti", "él", "on", "Mu", "st"]) for _ in range(pick.randint(1, 4)))
    line = lambda n: " ".join(word() for _ in range(n)) + "."
    shared = [line(30), line(45)]
    rows = [(i, "\n".join([line(60), pick.choice(shared), line(40)])) for i in range(40)]
    rows += [(50, rows[3][1]), (51, rows[3][1].replace("ra", "ro", 1)), (52, rows[3][1]), (60, "ab " * 400), (61, "x"), (62, ""), (63, None),
             (64, " \n\t "), (65, line(4000)), (None, rows[5][1])]
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([_row(i, t, "ab"[(i or 0) % 2]) for i, t in texts], SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _id(doc_id):
    return -1 << 63 if doc_id is None else doc_id


def test_repeated_passages(docs, texts):
    seen, expected = set(), {}
    for doc_id, text in sorted(texts, key=lambda r: _id(r[0])):
        body = (text or "").encode()
        gone = bytearray(len(body))
        for i in range(len(body) - 99):
            if body[i:i + 100] in seen:
                gone[i:i + 100] = b"\1" * 100
            seen.add(body[i:i + 100])
        expected[doc_id] = bytes(b for b, g in zip(body, gone, strict=True) if not g), len(body)
    found = suffix_dedup.remove_repeats(docs, 100).collect()
    assert {r.rest.doc_id: (bytes(r.kept or b""), r.n_bytes) for r in found} == expected


def test_repeated_rows_and_ids_are_not_repeats_of_themselves(spark):
    text = "".join(chr(97 + i * i % 26) + str(i) for i in range(90))
    rows = spark.createDataFrame([_row(1, text), _row(1, text), _row(1, text[:150] + "é" * 80), _row(2, text)], SCHEMA)
    kept = suffix_dedup.without_repeats(rows).collect()
    assert sorted(len(r.text) for r in kept if r.doc_id == 2) == [0]
    assert sum(r.text == text for r in kept) in (0, 2) and all(r.n_chars == len(r.text) for r in kept)
    assert kept[0].asDict().keys() == dict.fromkeys(rows.columns).keys()


def test_near_duplicates(docs, texts):
    def fingerprint(text):
        words = (text or "").encode().lower().split()
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 3]), 42) for i in range(max(len(words) - 2, bool(words)))]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [(i, fingerprint(t)) for i, t in texts]
    group = {i: {i} for i, _ in prints}
    for i, a in prints:
        for j, b in prints:
            if (a ^ b).bit_count() <= 2 and group[i] is not group[j]:
                group[i] |= group[j]
                for member in group[i]:
                    group[member] = group[i]
    found = {r.doc_id: (r.fingerprint % (1 << 64), r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert found == {i: (p, min(x for x in group[i] if x is not None)) for i, p in prints}
    kept = {r.doc_id for r in simhash.without_near_duplicates(docs).collect()}
    assert kept - {None} == {c for _, c in found.values()}


def test_fingerprint_tiles_lose_no_link(spark):
    pick = random.Random(3)
    prints = [pick.getrandbits(64) for _ in range(150)]
    prints += [p ^ 1 << pick.randrange(64) ^ 1 << pick.randrange(64) for p in prints for _ in range(2)]
    signed = sorted({p - (1 << 64) if p >> 63 else p for p in prints})
    links = simhash.links(spark.createDataFrame([(p,) for p in signed], "fingerprint long"), 2).collect()
    root = {p: p for p in signed}

    def top(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        assert ((a ^ b) % (1 << 64)).bit_count() <= 2
        root[top(a)] = top(b)
    assert all(top(a) == top(b) for a in signed for b in signed if ((a ^ b) % (1 << 64)).bit_count() <= 2)


def test_components(spark):
    edges = [(i, i + 1) for i in range(100, 140)] + [(5, 3), (3, 5), (9, 9), (7, 5)] + [(1, i) for i in range(200, 260)]
    found = dict(components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == {i: 100 for i in range(100, 141)} | {3: 3, 5: 3, 7: 3} | {i: 1 for i in [1, *range(200, 260)]}


def test_quality_counts(docs, texts):
    for r in quality_rules.measured(docs).collect():
        text = dict(texts)[r.rest.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        times = Counter(windows)
        covered = {j for i, w in enumerate(windows) if times[w] > 1 for j in range(i, i + 3)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        assert r.base_failed == (len(words) < 50 or 2 * len(covered) > len(words))


def test_quality_lines(spark):
    prose = " ".join(f"Word{i} and more" for i in range(30)) + "."
    menu = "Home | News | Sport | Weather | Contact"
    rows = [_row(1, f"{menu}\n{prose}\n\n© All rights reserved."), _row(2, "\n".join([menu + str(i) for i in range(60)] + [prose])), _row(3, None)]
    kept = quality_rules.cleaned(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [(r.doc_id, r.text, r.n_chars) for r in kept] == [(1, f"{prose}\n", len(prose) + 1)]


def test_quality_lines_of_other_scripts(spark):
    lines = ["यह एक साफ़ पंक्ति है।", "नदी के किनारे पानी", "मैं घर जा रही", "هل هذا سطر نظيف؟", "یہ ایک صاف سطر ہے۔", "这是一行干净的文字。", "「これはきれいな行です」", "Er sagte: „Ja, gern.“"]
    text = "\n".join(" ".join(f"word{i}{j}" for j in range(6)) + f" {line}" for i, line in enumerate(lines))
    bad = "a line that ends in a brace }\nand one in a dash -"
    kept = quality_rules.cleaned(spark.createDataFrame([_row(1, f"{text}\n{bad}")], SCHEMA)).collect()
    assert [r.text for r in kept] == [text]


def test_mixture(spark):
    rows = [_row(i, "word " * 20, s) for i, s in enumerate(["a"] * 3000 + ["b"] * 600 + ["c", None] * 200)]
    docs = spark.createDataFrame(rows, SCHEMA)
    mixed = mixing.mixed(docs, {"a": 0.25, "b": 0.5}, others=0.25)
    share = {r[0]: r[1] / 4000 for r in mixed.groupBy(F.when(F.col("source").isin("a", "b"), F.col("source"))).count().collect()}
    assert mixed.columns == docs.columns
    assert share["a"] == pytest.approx(0.25, abs=0.03) and share["b"] == pytest.approx(0.5, abs=0.04) and share[None] == pytest.approx(0.25, abs=0.04)
    times = Counter(Counter(r.doc_id for r in mixed.where("source = 'b'").collect()).values())
    rate = 0.5 * 4000 / 600
    for k in (1, 3, 5):
        assert times[k] / 600 == pytest.approx(math.exp(-rate) * rate**k / math.factorial(k), abs=0.06)
    assert sorted(map(tuple, mixing.mixed(docs.repartition(7), {"a": 0.25, "b": 0.5}, 0.25).collect()), key=repr) == sorted(map(tuple, mixed.collect()), key=repr)


def test_a_tiny_source_may_be_repeated_a_million_times(spark):
    docs = spark.createDataFrame([_row(1, "ab", "tiny"), _row(2, "word " * 400_000, "b"), _row(3, None, "b")], SCHEMA)
    counts = {r.doc_id: r["count"] for r in mixing.mixed(docs, {"tiny": 0.5}, others=0.5).groupBy("doc_id").count().collect()}
    assert counts[1] == pytest.approx(500_000, abs=4 * 500_000**0.5)


def test_repetitions_follow_the_exact_distribution(spark):
    # Rates of 100 are drawn in two parts.
    docs = spark.createDataFrame([_row(i, "a", "a") for i in range(2000)] + [_row(-1, "b" * 1_998_000, "b")], SCHEMA)
    mixed = mixing.mixed(docs, {"a": 0.1}, others=0.9).where("source = 'a'")
    counts = [r["count"] for r in mixed.groupBy("doc_id").count().collect()]
    chance = [math.exp(k * math.log(100) - 100 - math.lgamma(k + 1)) for k in range(200)]
    for at in (80, 90, 100, 110, 120):
        assert sum(c <= at for c in counts) / 2000 == pytest.approx(sum(chance[:at + 1]), abs=0.045)


def _tokenizer():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_word_tokenizer_gives_the_ids_of_whole_texts():
    tokenizer, pick = WordTokenizer(_tokenizer()), random.Random(1)
    for _ in range(500):
        text = "".join(pick.choice("abcXYZ .,'éÉßäÖñ-12 \n\tİı中!?") for _ in range(pick.randrange(50))) + pick.choice(["", "it's", "<|endoftext|>x"])
        ids = tokenizer._whole.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(tokenizer.encode(text.encode()), "<u4").tolist() == ids


@pytest.mark.parametrize("limits", [packing.Limits(256, 16, 256), packing.Limits(256, 3, 100)])
def test_packing_is_a_round_trip_within_its_limits(docs, texts, limits):
    tokenizer, pieces = WordTokenizer(_tokenizer()), packing.packed(docs, _tokenizer(), 2, limits).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    for doc_id, text in texts:
        own = sorted(by_doc[doc_id], key=lambda p: p.start)
        assert [p.start for p in own] == np.cumsum([0] + [p.length for p in own])[:-1].tolist()
        ids = np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist()
        assert ids == np.frombuffer(tokenizer.encode((text or "").encode()), "<u4").tolist() + [2]
    padding = 0
    for sequence in by_sequence.values():
        own = sorted(sequence, key=lambda p: p.offset)
        assert [p.offset for p in own] == np.cumsum([0] + [p.length for p in own])[:-1].tolist()
        size = sum(p.length for p in own)
        assert size <= limits.tokens and size <= limits.loss and len(own) <= limits.examples
        padding += 0 if size & (size - 1) == 0 else limits.tokens - size
    assert limits.loss < limits.tokens or padding < 0.02 * sum(p.length for p in pieces)


def test_toxicity_on_held_out_rows(spark):
    # Insults, look-alike spellings and labels are made up for the test.
    pick = random.Random(2)
    plain = lambda: " ".join(pick.choice(["river", "stone", "garden", "window", "morning", "paper"]) + pick.choice(["", "s"]) for _ in range(60))
    rows = [(i, plain() + (f" {pick.choice(['zorgle', 'Zorgling', 'z0rgled', 'blarfty'])} you" if i % 3 == 0 else ""), int(i % 3 == 0)) for i in range(600)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    lexicon = toxicity.learnt_lexicon(table.where("doc_id < 300"))
    found = {r.doc_id: r.density for r in toxicity.lexicon_density(table, lexicon, exceptions=["zorgle bird"]).collect()}
    assert all((found[i] > 0) == bool(toxic) for i, _, toxic in rows[300:])
    odd = spark.createDataFrame([(1, "a zorgle bird"), (2, None), (3, ""), (4, "a zоrgle")], "doc_id long, text string")
    assert {r.doc_id: r.density > 0 for r in toxicity.lexicon_density(odd, lexicon, ["zorgle bird"]).collect()} == {1: False, 2: False, 3: False, 4: True}


def test_lexicon_has_rare_and_short_insults(spark):
    # Insults and labels are made up for the test.
    insults = {i: "blarfty" for i in range(15)} | {i: "zug" for i in range(15, 40)}
    rows = [(i, f"the river\u00a0{insults.get(i, 'zugspitze')}, and a stone", int(i < 1200)) for i in range(4000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    lexicon = toxicity.learnt_lexicon(table)
    assert {"blar", "zug "} <= lexicon.keys() and "zugs" not in lexicon
    found = toxicity.lexicon_density(table, lexicon).where("density > 0").collect()
    assert {r.doc_id for r in found} == insults.keys()


def test_exact_top_k(spark, monkeypatch):
    monkeypatch.setattr(nearest, "SHARD", 300)
    pick = np.random.default_rng(4)
    vectors = np.round(pick.normal(size=(900, 6)), 1)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000, None), (1001, [float("nan")] * 6), (1002, [None] * 6), (1003, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, v array<double>").select("vec_id", nearest.scaled("v").alias("vector"))
    found = {(r.query_id, r.rank): (r.vec_id, r.score) for r in nearest.top_k(table, table.where("vec_id % 50 = 0"), 5).collect()}
    whole = np.floor(256 * vectors)
    expected = {}
    for q in range(0, 900, 50):
        scores = whole @ whole[q]
        for rank, i in enumerate([i for i in np.lexsort((np.arange(900), -scores)) if i != q][:5], 1):
            expected[q, rank] = (i, scores[i])
    assert found == expected


def test_hosts_of_many_labels(spark):
    pages = spark.createDataFrame([(1, f"http://{'a.' * 40_000}example.com/x"), (2, f"http://{'a.' * 40_000}")], "page_id long, url string")
    rules = spark.createDataFrame([("example.com", "/", "block"), ("com", "/", "allow")], "host string, path string, verdict string")
    found = url_filter.judged(pages, rules, pages.select("url").limit(0)).collect()
    assert {r.page_id: (r.rule, r.verdict) for r in found} == {1: ("example.com/", "block"), 2: (None, "allow")}


def test_url_verdicts(spark):
    urls = ["http://a.Example.com/en/x", "https://www.example.com/en/", "http://b.org/es/", "http://x.net/es/1?q", "http://x.net", None, "nothing",
            "http://bad.org/Page.html#top", "https://www.bad.org/Page", "http://bad.org/page", "http://notexample.com/en/", "http:///en/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = spark.createDataFrame([("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
                                   ("net", "/es/", "block")], "host string, path string, verdict string")
    listed = spark.createDataFrame([("http://bad.org/Page",), (None,)], "url string")
    found = {r.page_id: (r.rule, r.verdict) for r in url_filter.judged(pages, rules, listed).collect()}
    assert [found[i] for i in range(len(urls))] == [
        ("example.com/en/", "block"), ("www.example.com/en/", "allow"), (None, "allow"), ("net/es/", "block"), (None, "allow"), (None, "allow"),
        (None, "allow"), (None, "block"), (None, "block"), (None, "allow"), ("com/", "allow"), (None, "allow")]


def _check_backoff_scores(docs, texts):
    lists = {i: [None] + (t or "").encode().lower().split() for i, t in texts}
    single, pairs = Counter(), Counter()
    for words in lists.values():
        if len(words) > 1:
            single.update(words)
            pairs.update(zip(words, words[1:]))
    total = sum(n for w, n in single.items() if w is not None)
    found = lm_scoring.backoff_scores(docs).collect()
    assert sorted(_id(r.doc_id) for r in found) == sorted(map(_id, lists))
    for r in found:
        words = lists[r.doc_id]
        score = sum(math.log(pairs[p] / single[p[0]] if pairs[p] > 1 else 0.4 * single[p[1]] / total) for p in zip(words, words[1:]))
        assert r.n_words == len(words) - 1 and r.score == pytest.approx(score)
        assert r.mean_score == (pytest.approx(score / r.n_words) if r.n_words else None)


def test_backoff_scores(docs, texts, monkeypatch):
    _check_backoff_scores(docs, texts)
    monkeypatch.setattr(lm_scoring, "CHUNK", 5000)
    monkeypatch.setattr(lm_scoring, "BUCKET", 1000)
    _check_backoff_scores(docs, texts)


@pytest.mark.parametrize("order", [1, 3, 4])
def test_backoff_scores_of_any_order(docs, texts, order):
    lists = {i: [None] + (t or "").encode().lower().split() for i, t in texts}
    seen = Counter(tuple(words[i:i + n]) for words in lists.values() if len(words) > 1 for n in range(1, order + 1) for i in range(len(words) - n + 1))
    total = sum(len(words) - 1 for words in lists.values())

    def score(gram):
        if len(gram) == 1:
            return seen[gram] / total
        return seen[gram] / seen[gram[:-1]] if seen[gram] > 1 else 0.4 * score(gram[1:])

    for r in lm_scoring.backoff_scores(docs, order=order).collect():
        words = lists[r.doc_id]
        assert r.score == pytest.approx(sum(math.log(score(tuple(words[max(0, i - order + 1):i + 1]))) for i in range(1, len(words))))


def test_backoff_scores_tell_all_words_apart(spark):
    # Made-up words, so many that short hashes of them would coincide.
    pick = random.Random(8)
    texts = [(i, " ".join(f"w{int(30_000 * pick.random() ** 2)}" for _ in range(400))) for i in range(200)]
    _check_backoff_scores(spark.createDataFrame([_row(*t) for t in texts], SCHEMA), texts)


def test_chat_format(spark):
    # Made-up turns: a result logged before its call, a result without a call, and bad arguments.
    rows = [(1, 0, "user", "Hi", None, None, None), (1, 3, "assistant", None, "c1", "find", '{"q": "x", "n": 2}'), (1, 2, "tool", "found", "c1", None, None),
            (1, 4, "tool", "lost", "c9", None, None), (1, 5, "assistant", None, "c2", "find", '{"n": 1}'), (2, 0, "assistant", None, "c1", "find", "{"),
            (None, None, None, None, None, None, None), (2, 1, "assistant", None, None, "other", "NaN")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, call_id string, tool string, arguments string")
    schema = {"find": {"type": "object", "required": ["q"], "properties": {"q": {"type": "string"}, "n": {"type": "integer"}}}}
    found = chat.formatted(table, schema).orderBy("conv_id", "turn", "step", "result_turn").collect()
    assert [(r.conv_id, r.turn, r.step, r.status) for r in found] == [
        (None, None, 0, "ok"), (1, 0, 0, "ok"), (1, 3, 0, "ok"), (1, 3, 1, "ok"), (1, 4, 0, "no_call"), (1, 5, 0, "bad_arguments"), (2, 0, 0, "bad_json"), (2, 1, 0, "bad_json")]
    assert found[2].message == '{"content":null,"role":"assistant","tool_calls":[{"arguments":{"n":2,"q":"x"},"id":"c1","name":"find"}]}'


def test_results_of_a_repeated_call_id(spark):
    # Made-up turns: one id is called four times; the second call has no result, the third has one logged before it.
    call = lambda turn: (1, turn, "assistant", None, "c", "find", "{}")
    result = lambda turn: (1, turn, "tool", "found", "c", None, None)
    rows = [call(0), result(1), call(5), result(9), call(10), call(20), result(21), result(22)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, call_id string, tool string, arguments string")
    found = chat.formatted(table, {"find": {}}).orderBy("turn", "step", "result_turn").collect()
    assert [(r.turn, r.result_turn, r.status) for r in found] == [
        (0, None, "ok"), (0, 1, "ok"), (5, None, "no_result"), (10, None, "ok"), (10, 9, "ok"), (20, None, "ok"), (20, 21, "ok"), (20, 22, "ok")]


def test_empty_tables(spark, empty):
    none = empty.select("doc_id", F.lit(0).alias("toxic"), "text")
    pages = spark.createDataFrame([], "page_id long, url string")
    rules = spark.createDataFrame([], "host string, path string, verdict string")
    vectors = spark.createDataFrame([], "vec_id long, vector array<double>")
    results = [suffix_dedup.without_repeats(empty), simhash.near_duplicates(empty), simhash.without_near_duplicates(empty), quality_rules.cleaned(empty),
               mixing.mixed(empty, {"a": 1.0}, 0.0), lm_scoring.backoff_scores(empty), packing.packed(empty, _tokenizer(), 2),
               url_filter.judged(pages, rules, pages), nearest.top_k(vectors, vectors, 5), toxicity.lexicon_density(empty, toxicity.learnt_lexicon(none))]
    assert [r.count() for r in results] == [0] * len(results)
