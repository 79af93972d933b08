"""Line-first cleaning of documents.

Lines are judged one by one: prose ends in a punctuation mark, navigation is a row of
separators or a run of short entries, and boilerplate and symbol noise give themselves away.
Lines that fail are taken out.  A document that loses too much of its text that way is
rejected whole, and so is one too short or too repetitive to begin with.

Everything is a column expression over one row at a time: nothing is shuffled.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\x0c\r"
MIN_WORDS = 50
MAX_REPEATED = 0.5
MAX_LOST = 0.5
SYMBOLS = "#*$%&|<>"
#: Three or more lines in a row that are this short and end in a letter or digit are a menu, not prose.
MENU_CHARS = 40
#: A boilerplate phrase condemns a line of fewer characters than this; longer ones say more than the phrase.
BOILERPLATE_CHARS = 200
#: Phrases that a page repeats whatever it is about, without the letter that may be a capital.
#: English, Spanish, French and German.
BOILERPLATE = (
    "ll rights reserved", "ccept cookies", "ookie policy", "rivacy policy", "erms of use", "erms of service",
    "nable JavaScript", "ubscribe to our", "lick here", "orem ipsum", "icensed under", "eleased under",
    "erechos reservados", "olítica de cookies", "ceptar cookies", "olítica de privacidad", "érminos de uso", "viso legal",
    "roits réservés", "ccepter les cookies", "olitique de confidentialité", "onditions d'utilisation", "entions légales",
    "echte vorbehalten", "ookies akzeptieren", "atenschutzerklärung", "utzungsbedingungen",
)
#: What prose ends in: letters with their marks, digits, closing brackets and quotes, and the sentence marks of many scripts.
ENDINGS = (r"[\p{L}\p{M}\p{N}.!?…:;,\"'\p{Pi}\p{Pf}[\p{Pe}&&[^}]]"
           "।॥؟۔،؛。．！？，、：；｡､։׃።፣፤፥፧፨၊။។៕།༎᠂᠃܀܁܂߹᱾᱿෴꧈꧉꫰꫱꯫๚๛]")


def measured(docs: DataFrame) -> DataFrame:
    """One row for every row of ``docs``: rest (its columns but the text), the counts, the verdict.

    n_words, word_chars (code points in words), n_symbols, n_dup_lines (lines with a word that
    equal an earlier line), n_repeat_words (words inside three-word windows that occur twice or
    more), base_failed, kept, lines_cut, and clean_text, which is the text without the lines
    that fail a rule.  A null or empty text has zeros, fails, and stays as it is.
    """
    rest = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"])
    text = F.coalesce("text", F.lit(""))
    spaced = text
    for mark in SPACE[1:]:
        spaced = F.replace(spaced, F.lit(mark), F.lit(" "))
    rows = docs.select(rest.alias("rest"), "text", F.array_remove(F.split(spaced, " "), "").alias("words"),
                       F.split(text, "\n").alias("lines"))
    rows = rows.withColumns({
        "hashes": F.transform("words", lambda w: F.xxhash64(w)),
        "worded": F.filter("lines", lambda line: F.btrim(line, F.lit(SPACE)) != ""),
        "entries": F.transform("lines", _entry),
    })
    unlisted = lambda _, i: ~_in_menu(F.col("entries"), i)
    rows = rows.withColumn("prose", F.when(F.size(F.filter("entries", lambda e: e)) < 3, F.col("lines")).otherwise(F.filter("lines", unlisted)))
    rows = rows.withColumn("passed", F.when(_suspect(text), F.filter("prose", _passes)).otherwise(F.filter("prose", _ended)))
    windows = F.transform("hashes", lambda h, i: F.xxhash64(h, F.get("hashes", i + 1), F.get("hashes", i + 2)))
    rows = rows.withColumn("windows", F.slice(windows, 1, F.greatest(F.size("hashes") - 2, F.lit(0))))
    # Most texts repeat no window, which is told without sorting.
    repeated = F.when(F.size(F.array_distinct("windows")) == F.size("windows"), 0).otherwise(_let(
        F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))), _covered))
    symbols = text
    for mark in SYMBOLS:
        symbols = F.replace(symbols, F.lit(mark), F.lit(""))
    rows = rows.select(
        "rest", "text",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(symbols)).cast("long").alias("n_symbols"),
        (F.size("worded") - F.size(F.array_distinct("worded"))).cast("long").alias("n_dup_lines"),
        repeated.cast("long").alias("n_repeat_words"),
        (F.size("lines") - F.size("passed")).alias("lines_cut"),
        F.when(F.col("text").isNotNull(), F.array_join("passed", "\n")).alias("clean_text"))
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    left = F.length(F.coalesce("clean_text", F.lit(""))) >= (1 - MAX_LOST) * F.length(F.coalesce("text", F.lit("")))
    judged = rows.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & left).drop("text")
    # Through a generated row no filter on the verdict moves down, where it would work out every step again for each word.
    return judged.select(F.inline(F.array(F.struct(*judged.columns))))


def cleaned(docs: DataFrame) -> DataFrame:
    """The documents that pass, without their failed lines.

    Columns stay as they are, except that ``n_chars``, where there is one, follows the text.
    """
    new = {"text": F.col("clean_text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.length("clean_text").cast(docs.schema["n_chars"].dataType)
    return measured(docs).where("kept").select(
        *[new[c].alias(c) if c in new else F.col(f"rest.`{c}`") for c in docs.columns])


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with the value computed once, however often it is used."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def _covered(windows: Column) -> Column:
    """How many words lie in windows that stand beside an equal one in this sorted list."""
    twice = F.filter(windows, lambda w, i: (w["h"] == F.get(windows, i + 1)["h"])
                     | (i > 0) & (w["h"] == F.get(windows, i - 1)["h"]))
    return F.size(F.array_distinct(F.flatten(F.transform(twice, lambda w: F.array(w["i"], w["i"] + 1, w["i"] + 2)))))


def _suspect(text: Column) -> Column:
    """Whether a text can hold a line that breaks a rule other than that of its ending."""
    return text.rlike(r"[#*$%&!]{2}|[|>]") | _boilerplate(text)


def _boilerplate(text: Column) -> Column:
    return functools.reduce(Column.__or__, [F.contains(text, F.lit(phrase)) for phrase in BOILERPLATE])


def _ended(line: Column) -> Column:
    """Whether a line ends as prose does, in any script: in a letter, a digit or a closing mark.

    Blank lines pass, as they part paragraphs.
    """
    end = F.right(F.btrim(line, F.lit(SPACE)), F.lit(1))
    return (end == "") | end.rlike(ENDINGS)


def _entry(line: Column) -> Column:
    """Whether a line could be an entry of a menu."""
    return F.length(line).between(1, MENU_CHARS) & F.btrim(line, F.lit(SPACE)).rlike(r"[\p{L}\p{M}\p{N}]\z")


def _in_menu(entries: Column, i: Column) -> Column:
    """Whether line ``i`` is one of three entries in a row."""
    near = {k: F.coalesce(F.get(entries, i + k), F.lit(False)) for k in (-2, -1, 0, 1, 2)}
    return near[0] & (near[-2] & near[-1] | near[-1] & near[1] | near[1] & near[2])


def _passes(line: Column) -> Column:
    """Whether a line is neither a row of separators, nor symbol noise, nor boilerplate, and ends well."""
    gaps = F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit("")))
    separators = F.regexp_count(line, F.lit("[|>]"))
    noise = F.regexp_count(line, F.lit(r"[#*$%&!]{2,}(?=\s|$)"))
    boilerplate = _boilerplate(line) & (F.length(line) < BOILERPLATE_CHARS)
    return ~((separators >= 2) & (separators * 4 >= gaps) | (noise * 2 > gaps + 1) | boilerplate) & _ended(line)
