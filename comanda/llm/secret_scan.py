"""Secrets in texts: assignments, access keys, long hex digits, and random strings.

The first three kinds have fixed forms.  Random strings are found by how badly a tokenizer
copes with them: a vocabulary learnt from prose and code covers a word with few tokens, but
needs one for every character or two of a random string.  Checksums, UUIDs, dates and other
known identifiers look random too, and are left out first.
"""

from __future__ import annotations

import base64
import functools
import os
import re
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

#: What counts as a secret by its form alone: the pattern, the group whose length counts, and its least length.
FORMS = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}
KINDS = (*FORMS, "random")
#: Strings that may be random, from this length on.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")
#: Random-looking strings that are no secrets: checksums, UUIDs, numbers and dates with their separators, and network addresses.
HARMLESS = re.compile(
    r"(?:sha\d+[-_=])?(?:[0-9A-Fa-f]{32}|[0-9A-Fa-f]{40}|[0-9A-Fa-f]{56}|[0-9A-Fa-f]{64}|[0-9A-Fa-f]{96}|[0-9A-Fa-f]{128})"
    r"|sha\d+-[A-Za-z0-9+/]+=*|(?:urn-uuid-)?[0-9A-Fa-f]{8}-(?:[0-9A-Fa-f]{4}-){3}[0-9A-Fa-f]{12}"
    r"|[0-9TZ+/_=-]+|(?:[0-9A-Fa-f]{1,4}-){5,}[0-9A-Fa-f]{1,4}")
#: How byte-level vocabularies of this kind cut a text before they encode it.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A string is encoded in parts of this length, as the encoder slows down on longer ones.
PART = 512


def secret_spans(docs: DataFrame, vocabulary: str, most_per_token: float = 1.75) -> DataFrame:
    """doc_id and spans (kind, start, end) of every row, in order of start, then of kind.

    ``vocabulary`` is the path of a file of tiktoken ranks on every machine.  A string of 20 or
    more characters is random if it has fewer than ``most_per_token`` of them a token; strings that
    a form has marked already aren't marked again.  Offsets count characters, and the end isn't part
    of the span.  Whole texts are scanned; a null or empty text has no spans.  Rows that repeat are
    judged each on its own.
    """
    rows = docs.selectExpr("cast(doc_id as long) as doc_id", "text")
    return rows.mapInArrow(lambda batches: _scanned(batches, os.fspath(vocabulary), most_per_token),
                           "doc_id long, spans array<struct<kind: string, start: long, end: long>>")


@functools.cache
def _encoding(path: str) -> tiktoken.Encoding:
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})


def _per_token(text: str, encoding: tiktoken.Encoding) -> float:
    tokens = sum(len(encoding.encode_ordinary(text[i:i + PART])) for i in range(0, len(text), PART))
    return len(text) / tokens


def _spans(text: str, encoding: tiktoken.Encoding, most: float) -> list[tuple[int, int, int]]:
    """Start, number of the kind, and end of every secret."""
    found = [(m.start(), kind, m.end()) for kind, (form, group, least) in enumerate(FORMS.values())
             for m in re.finditer(form, text, re.ASCII) if m.end(group) - m.start(group) >= least]
    taken = sorted(found)
    for m in CANDIDATE.finditer(text):
        if HARMLESS.fullmatch(m[0]) or text.endswith("base64,", 0, m.start()):
            continue
        if _per_token(m[0], encoding) < most and not any(start < m.end() and m.start() < end for start, _, end in taken):
            found.append((m.start(), len(FORMS), m.end()))
    return sorted(found)


def _scanned(batches: Iterator[pa.RecordBatch], path: str, most: float) -> Iterator[pa.RecordBatch]:
    encoding = _encoding(path)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    for batch in batches:
        spans = [[{"kind": KINDS[k], "start": start, "end": end} for start, k, end in _spans(text.as_py() or "", encoding, most)]
                 for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, kind)], ["doc_id", "spans"])
