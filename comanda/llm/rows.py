"""How operators tell the rows of a document table apart.

A row is known by its ``doc_id`` and a 31-bit tag of its text, so a table that repeats an id
with other texts is still handled row by row.  Rows that repeat both are one document: they
are judged once and each gets that result.  A null id counts as the smallest number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NO_ID = -(1 << 63)


def doc_key(doc_id: str = "doc_id") -> Column:
    """The id as a number that is never null."""
    return F.coalesce(F.col(doc_id).cast("long"), F.lit(NO_ID))


def text_tag(text: str = "text") -> Column:
    """31 bits that tell the texts of a repeated id apart; a null text counts as empty."""
    return F.shiftrightunsigned(F.xxhash64(F.coalesce(F.col(text), F.lit(""))), 33)


def packed(docs: DataFrame, *apart: str) -> DataFrame:
    """``docs`` as the columns named in ``apart``, doc, tag and a struct ``rest`` of all others.

    Whatever the other columns are called, they can't clash with what an operator adds.
    """
    rest = [F.col(f"`{c}`") for c in docs.columns if c not in apart or c == "doc_id"]
    return docs.select(doc_key().alias("doc"), text_tag().alias("tag"), *apart, F.struct(*rest).alias("rest"))
