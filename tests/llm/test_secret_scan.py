"""Secret spans against plain loops over the text, and random strings among made-up prose."""

from __future__ import annotations

import os
import random
import re
import string

import pytest

from comanda.llm import secret_scan

SCHEMA = "doc_id long, text string, spans string, kind long"
WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")


@pytest.fixture(scope="module")
def vocabulary():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_multi_50k.tiktoken")


def scan(spark, texts, vocabulary):
    docs = spark.createDataFrame([(i, t, "x", 3) for i, t in enumerate(texts)], SCHEMA)
    return {r.doc_id: [tuple(s) for s in r.spans] for r in secret_scan.secret_spans(docs, vocabulary).collect()}


def _run(text, start, allowed):
    end = start
    while end < len(text) and text[end] in allowed:
        end += 1
    return end


def assigned(text):
    """Assignments, read character by character."""
    lower = "".join(c.lower() if c in string.ascii_uppercase else c for c in text)
    value, at = string.ascii_letters + string.digits + "+/_.=-", 0
    while at < len(text):
        end = None
        for word in WORDS:
            if not lower.startswith(word, at):
                continue
            i = at + len(word)
            i += text[i:i + 1] in ('"', "'")
            i = _run(text, i, " ")
            if text[i:i + 1] not in (":", "="):
                continue
            i = _run(text, i + 1, " ")
            i += text[i:i + 1] in ('"', "'") and bool(text[i:i + 1])
            if _run(text, i, value) > i:
                end = _run(text, i, value)
                if end - i >= 6:
                    yield at, end
                break
        at = end or at + 1


def test_known_forms(spark, vocabulary):
    pick = random.Random(2)
    bits = [*WORDS, "TOKEN", "Secret", "ſecret", "=", ":", " ", " ", '"', "'", "abc123", "zz.zz=", "é", "\n", "AKIA", "Q7" * 9, "0af" * 8, "0af", "-", "x"]  # made-up credentials
    texts = ["".join(pick.choices(bits, k=30)) for _ in range(300)] + ["", None, " \n", "token=" * 3, "é" * 5 + "passwd : 'hunter2'", "AKIA" + "B" * 16]
    texts.append("la " * 500_000 + "secret=abcdef")
    for i, spans in scan(spark, texts, vocabulary).items():
        text = texts[i] or ""
        expected = [(start, "assign", end) for start, end in assigned(text)]
        for kind, form, least in (("access", "AKIA[A-Z0-9]+", 20), ("hex", "[0-9a-f]+", 24)):
            expected += [(m.start(), kind, m.end()) for m in re.finditer(form, text) if len(m[0]) >= least]
        expected.sort(key=lambda s: (s[0], secret_scan.KINDS.index(s[1])))
        assert [(start, kind, end) for kind, start, end in spans if kind != "random"] == expected


def test_random_strings_stand_out(spark, vocabulary):
    pick = random.Random(3)
    keys = ["".join(pick.choices(string.ascii_letters + string.digits, k=pick.randint(32, 60))) for _ in range(200)]  # made-up keys
    found = scan(spark, [f"the key is é {key}, keep it" for key in keys], vocabulary)
    caught = [i for i, spans in found.items() if spans == [("random", 13, 13 + len(keys[i]))]]
    assert len(caught) >= 195


def test_words_and_identifiers_are_left_alone(spark, vocabulary):
    harmless = ["Donaudampfschifffahrtsgesellschaft", "anticonstitutionnellement", "getElementsByClassNameFromDocument", "2024-03-05T12-11-10Z",
                "123e4567-e89b-12d3-a456-426614174000", "4242-" * 8 + "42", "my-very-long-blog-post-slug", "D41D8CD98F00B204E9800998ECF8427E", "data:image/png;base64,iVBORw0KGgoAAAANSUhEUgAAAAUA"]
    assert all(spans == [] for spans in scan(spark, harmless, vocabulary).values())


def test_no_rows(spark, vocabulary):
    assert secret_scan.secret_spans(spark.createDataFrame([], SCHEMA), vocabulary).collect() == []
