"""Fill-in-the-middle examples: the cuts against a plain split into lines, and exact round trips."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from comanda.llm import middle_out

SCHEMA = "doc_id long, text string, form string, output string"


@pytest.fixture(scope="module")
def texts():
    """Made-up texts with shared passages and odd ones."""
    pick = random.Random(8)
    line = lambda: "".join(pick.choices("ab é\t漢", k=pick.randint(0, 200))) + "\n"
    shared = "".join(line() for _ in range(60))
    made = [shared[pick.randrange(900):] + line() * pick.randint(0, 30) + pick.choice(["", "end"]) for _ in range(60)]
    return made + [None, "", "\n", "\n\n\n", "one line", "a <S> b", "x" * 5000 + "<P>", "<" + "y" * 255 + "<M>" + "z" * 600, "a" * 300_000, "ab\n" * 500_000,
                   "é<P", "S>", "<\n<P\n", made[0], made[0]]


def plain(doc_id, text, seed, rates):
    """The same example from a list of lines."""
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digits = hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()
    h = [int(digits[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= rates.rearranged:
        return len(lines), "plain", None, None, text
    a, b = sorted(x % (len(lines) + 1) for x in h[:2])
    before, middle, after = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if h[3] % 100 < rates.suffix_first:
        return len(lines), "spm", len(before), len(middle), f"<S>{after}<P>{before}<M>{middle}"
    return len(lines), "psm", len(before), len(middle), f"<P>{before}<S>{after}<M>{middle}"


@pytest.mark.parametrize("seed, rates", [(7, middle_out.Rates()), (1, middle_out.Rates(60, 90))])
def test_examples(spark, texts, seed, rates):
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], SCHEMA)
    made = middle_out.rearranged(docs, seed, rates)
    for row in made.select("*", middle_out.restored().alias("back")).collect():
        assert tuple(row)[1:-1] == plain(row.doc_id, texts[row.doc_id], seed, rates)
        assert row.back == (texts[row.doc_id] or "")


def test_markers_across_chunks_are_seen():
    for before in range(middle_out.SHORTEST - 4, middle_out.LONGEST + 4):
        assert middle_out.Lines(b"a" * before + b"<M>" + b"a" * 500).marked()


def test_shared_passages_give_shared_chunks():
    pick = random.Random(9)
    passage, other = pick.randbytes(60_000), pick.randbytes(1_000)
    chunks = [{body[a:b] for a, b in zip(edges, edges[1:], strict=False)} for body in (passage, other + passage) for edges in [middle_out.borders(body)]]
    assert len(chunks[0] & chunks[1]) > 0.9 * len(chunks[0])


def test_null_ids_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "a\nb\n", "", "")], SCHEMA)
    assert middle_out.rearranged(docs).select(middle_out.restored()).first()[0] == "a\nb\n"
    assert middle_out.rearranged(docs.limit(0)).collect() == []
