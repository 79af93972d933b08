"""Toxicity scores from a weighted lexicon.

The lexicon is learnt: words, and stems of words (their first letters, so that endings don't
matter), that are far more frequent in documents labelled toxic.  A whole word that is known
counts for itself, whatever its stem.  Phrases that hold such a word but stand in clean
documents are learnt as exceptions.  Texts are folded first: look-alike letters of other scripts,
and digits and signs that stand for letters, become those letters.  An Aho-Corasick automaton
finds all entries in one pass over a text.  Hits inside an exception phrase don't count.  The sum
of the weights, normalised by length, is turned into a probability that is fitted on the
labelled documents.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STEMS = (4, 5, 6)
#: Labelled documents to learn from; of more, so many are chosen by a hash of their id.
LABELS = 200_000
#: An entry must be in so many toxic documents, or in this share of them if that is less, and have this weight.
LEAST_DOCS, SHARE, LEAST_WEIGHT = 7, 0.02, 1.0
#: Standard errors taken off a weight, so that stems few documents have don't get in by chance.
DOUBT = 2.0
#: Cyrillic and Greek letters that look like Latin ones, then digits and signs used for letters.
LOOKALIKES = dict(zip("асеорхуіјѕԁһոαοενικρτυ@$013457", "aceopxyijsdhnaoevikptuasoieast", strict=True))
_MARKS = "!\"#%&'()*+,-./:;<=>?[\\]^_`{|}~\t\n\r\x0b\x0c"
_FOLD = str.maketrans(LOOKALIKES | dict.fromkeys(_MARKS, " "))


def fold(text: str) -> str:
    """Lower case, with look-alikes as the letters they stand for and punctuation as spaces."""
    return text.lower().translate(_FOLD)


def chosen(labels: DataFrame, most: int = LABELS) -> DataFrame:
    """Labels of ``most`` documents, or a few more or less: small enough to be sent to every task."""
    share = min(1.0, most / max(1, labels.count()))
    return F.broadcast(labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20)))


def learnt_lexicon(labelled: DataFrame) -> dict[str, float]:
    """Stems, words and weights from rows of text and toxic (0 or 1).  A whole word ends in a space.

    A weight is the log ratio of the frequencies in toxic and clean documents, less ``DOUBT``
    standard errors.  Words whose stem is in the lexicon, but which surely don't belong there
    themselves, have weight 0.

    Counts cover all rows; only the lexicon is collected.  Every entry needs ``LEAST_DOCS``
    documents, so its size is bounded by that of the labelled texts.  Rows with a null text or label
    tell nothing.  Without toxic rows the lexicon is empty.
    """
    rows = _told(labelled)
    counts = rows.mapInArrow(lambda batches: _counted(batches, _entries), "entry string, toxic long, clean long")
    counts = counts.groupBy("entry").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    totals = _totals(rows)
    if not totals[0]:
        return {}
    weighed = counts.where(F.col("toxic") + F.col("clean") >= _least(totals)).withColumns(_weight(totals)).persist()
    try:
        strong = weighed.where((F.col("toxic") >= _least(totals)) & (F.col("weight") >= LEAST_WEIGHT)).select("entry", "weight")
        lexicon = {r.entry: r.weight for r in strong.collect()}
        words = weighed.where(F.endswith("entry", F.lit(" ")) & (F.col("most") < LEAST_WEIGHT))
        stems = words.select("entry", F.explode(F.array(*[F.left("entry", F.lit(n)) for n in STEMS])).alias("stem"))
        harmless = stems.join(strong.select(F.col("entry").alias("stem")), "stem", "left_semi").select("entry").distinct()
        return lexicon | {r.entry: 0.0 for r in harmless.collect()}
    finally:
        weighed.unpersist()


def learnt_exceptions(labelled: DataFrame, lexicon: Mapping[str, float]) -> list[str]:
    """Pairs of neighbouring words, one of them an insult by itself, that surely are more frequent in clean documents."""
    rows, totals = _told(labelled), None
    if lexicon:
        totals = _totals(rows)
    if not totals or not totals[0]:
        return []
    automaton = _automaton(lexicon, ())
    counts = rows.mapInArrow(lambda batches: _counted(batches, lambda text: _pairs(text, automaton)), "entry string, toxic long, clean long")
    pairs = counts.groupBy("entry").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    return [r.entry for r in pairs.where(F.col("clean") >= LEAST_DOCS).withColumns(_weight(totals)).where("most < 0").collect()]


def _told(labelled: DataFrame) -> DataFrame:
    return labelled.where("text is not null and toxic is not null").select("text", F.col("toxic").cast("int").alias("toxic"))


def _totals(rows: DataFrame) -> Sequence[int]:
    """Toxic and clean documents."""
    return rows.agg(F.count_if(F.col("toxic") == 1), F.count_if(F.col("toxic") != 1)).first()


def _least(totals: Sequence[int]) -> float:
    return min(LEAST_DOCS, max(2.0, SHARE * totals[0]))


def _weight(totals: Sequence[int]) -> dict[str, Column]:
    """The least and the most that an entry's log ratio may well be."""
    ratio = F.log((F.col("toxic") + 0.5) / (totals[0] + 1)) - F.log((F.col("clean") + 0.5) / (totals[1] + 1))
    doubt = DOUBT * F.sqrt(1 / (F.col("toxic") + 1) + 1 / (F.col("clean") + 1))
    return {"weight": ratio - doubt, "most": ratio + doubt}


def lexicon_density(docs: DataFrame, lexicon: dict[str, float], exceptions: Sequence[str] = ()) -> DataFrame:
    """doc_id and density for every row: weights of the stems found, over the root of the word count.

    A word counts once: as itself if the lexicon has it whole, else with its heaviest stem.  Words
    inside one of the ``exceptions``, phrases of whole words, don't count.  A null text, or one
    without words, has 0.
    """
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: _densities(batches, lexicon, exceptions), "doc_id long, density double")


def calibrated(densities: DataFrame, labels: DataFrame) -> tuple[float, float]:
    """Offset and slope of the logistic curve from density to the share of toxic documents.

    Fitted on a histogram of all labelled rows (doc_id, toxic), which has 5001 bars at most.
    """
    bar = F.round(F.least(F.col("density"), F.lit(50.0)), 2)
    bars = (densities.join(labels.where("toxic is not null"), "doc_id").groupBy(bar.alias("x"))
            .agg(F.count("*").alias("n"), F.sum(F.col("toxic").cast("double")).alias("toxic")).collect())
    if not bars:
        return 0.0, 1.0
    x, n, toxic = (np.array([float(b[i]) for b in bars]) for i in range(3))
    inputs, at = np.stack([np.ones_like(x), x], axis=1), np.zeros(2)
    for _ in range(50):  # Newton's method, with a weak pull to 0 where the classes part cleanly
        p = 1 / (1 + np.exp(-np.clip(inputs @ at, -30, 30)))
        slope = inputs.T @ (toxic - n * p) - 0.1 * at
        at = at + np.linalg.solve((inputs * (n * p * (1 - p))[:, None]).T @ inputs + 0.1 * np.eye(2), slope).clip(-2, 2)
    return float(at[0]), float(at[1])


def _entries(text: str) -> set[str]:
    """The words of a text, each with a space behind it, and their stems."""
    words = set(fold(text).split())
    return {f"{word} " for word in words} | {word[:n] for word in words for n in STEMS if len(word) >= n}


def _counted(batches: Iterator[pa.RecordBatch], entries: Callable[[str], Iterable[str]]) -> Iterator[pa.RecordBatch]:
    """How many toxic and clean documents of each batch have an entry."""
    for batch in batches:
        counts: tuple[Counter, Counter] = Counter(), Counter()
        for text, toxic in zip(batch.column("text"), batch.column("toxic").to_pylist(), strict=True):
            counts[toxic == 1].update(entries(text.as_py()))
        found = list(counts[0] | counts[1])
        yield pa.RecordBatch.from_arrays(
            [pa.array(found, pa.string()), *(pa.array([c[e] for e in found], pa.int64()) for c in counts[::-1])],
            ["entry", "toxic", "clean"])


def _automaton(lexicon: Mapping[str, float], exceptions: Iterable[str]) -> ahocorasick.Automaton:
    """Finds entries at the start of words.  What it gives for each: its length, kind and weight, or where a phrase's words start."""
    automaton = ahocorasick.Automaton()
    for entry, weight in lexicon.items():
        automaton.add_word(f" {entry}", (len(entry), "word" if entry.endswith(" ") else "stem", weight))
    for phrase in exceptions:
        words = " ".join(fold(phrase).split())
        if " " in words:
            automaton.add_word(f" {words} ", (len(words) + 1, "phrase", [i for i, c in enumerate(f" {words}") if c == " "]))
    automaton.make_automaton()
    return automaton


def _hits(folded: str, automaton: ahocorasick.Automaton) -> dict[int, float]:
    """Where insults start in a text of words with one space before and behind each, and their weights."""
    stems: dict[int, float] = {}
    words: dict[int, float] = {}
    excused: set[int] = set()
    for end, (length, kind, value) in automaton.iter(folded) if len(automaton) else ():
        start = end - length
        if kind == "phrase":
            excused.update(start + i for i in value)
        elif kind == "word":
            words[start] = value
        else:
            stems[start] = max(value, stems.get(start, 0.0))
    return {start: weight for start, weight in (stems | words).items() if weight > 0 and start not in excused}


def _pairs(text: str, automaton: ahocorasick.Automaton) -> set[str]:
    """Each insult of a text with the word before it, and with the one behind it."""
    words = fold(text).split()
    hits, pairs, at = _hits(f" {' '.join(words)} ", automaton), set(), 0
    for i, word in enumerate(words if hits else ()):
        if at in hits:
            pairs.update(" ".join(pair) for pair in (words[i - 1:i + 1] if i else [], words[i:i + 2]) if len(pair) == 2)
        at += len(word) + 1
    return pairs


def _densities(batches: Iterator[pa.RecordBatch], lexicon: Mapping[str, float], exceptions: Sequence[str]) -> Iterator[pa.RecordBatch]:
    automaton = _automaton(lexicon, exceptions)
    for batch in batches:
        found = [_density(text.as_py() or "", automaton) for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), pa.array(found, pa.float64())], ["doc_id", "density"])


def _density(text: str, automaton: ahocorasick.Automaton) -> float:
    words = fold(text).split()
    total = sum(_hits(f" {' '.join(words)} ", automaton).values())
    return total / math.sqrt(len(words)) if total else 0.0
