"""Token ids of texts, with a memory of the words already seen."""

from __future__ import annotations

import functools
import json
import os
import re

import numpy as np
from tokenizers import Tokenizer

#: Words kept in memory by one worker, about 150 bytes each; beyond that it starts afresh.
WORDS = 2_000_000
_PLAIN = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,]?)")


class WordTokenizer:
    """Encodes texts with a tokenizer whose tokens never cross white space.

    Ids come as bytes, four for each, smallest first.  They equal those that the tokenizer gives
    for the whole text: each word is encoded once and then looked up.
    """

    def __init__(self, path: str) -> None:
        self._whole = Tokenizer.from_file(path)
        self._words: dict[bytes, bytes] = {}
        self._letters = _letter_forms(self._whole)
        self._model = self._whole.model
        self._marks = {mark: self._full(mark) for mark in ("", ".", ",")}

    def encode(self, text: bytes | None) -> bytes:
        words = (text or b"").split()
        try:
            return b"".join(map(self._words.__getitem__, words))
        except KeyError:
            if len(self._words) > WORDS:
                self._words.clear()
            for word in words:
                if word not in self._words:
                    self._words[word] = self._encode(word)
            return b"".join(map(self._words.__getitem__, words))

    def _encode(self, word: bytes) -> bytes:
        text = word.decode()
        plain = _PLAIN.fullmatch(text) if self._letters else None
        if not plain:
            return self._full(text)
        letters, mark = plain.groups()
        form = letters.lower()
        key = form.encode()
        ids = self._words.get(key)
        if ids is None:
            ids = self._words[key] = _packed([t.id for t in self._model.tokenize(form.translate(self._letters))])
        return ids + self._marks[mark]

    def _full(self, text: str) -> bytes:
        return _packed(self._whole.encode(text, add_special_tokens=False).ids)


def _packed(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def _letter_forms(tokenizer: Tokenizer) -> dict[int, str]:
    """How the model spells Latin letters, if a run of them in lower case is always one piece.

    That holds for tokenizers that lower the case, part letters from all else and then spell
    bytes as letters.  For these, words of letters can go straight to the model, which takes a
    quarter of the time.  For others this is empty.
    """
    parts = json.loads(tokenizer.to_str())
    steps = [s["type"] for s in (parts["normalizer"] or {}).get("normalizers", [])]
    cuts = (parts["pre_tokenizer"] or {}).get("pretokenizers", [])
    if steps != ["NFC", "Replace", "Lowercase"] or [c["type"] for c in cuts] != ["Split", "ByteLevel"]:
        return {}
    if not cuts[0]["pattern"].get("Regex", "").endswith(r"[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"):
        return {}
    letters = [chr(c) for c in range(0x61, 0x100) if chr(c).isalpha() and _PLAIN.fullmatch(chr(c))]
    return {ord(c): tokenizer.pre_tokenizer.pre_tokenize_str(c)[0][0] for c in letters}


@functools.lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of this worker; later batches and tasks use its memory again."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordTokenizer(path)
