"""Scan folders of target workbooks (.xlsx) on the executors.

Spark has no spreadsheet reader, so the files are loaded with the
``binaryFile`` source and decoded inside ``mapInPandas``: one workbook per
row, decoded where it lives, with only the standard library (an .xlsx file
is a zip of XML parts).  Only the named sheet is read, its first row is the
header, and an empty cell is null.
"""

from __future__ import annotations

import io
import re
import sys
import zipfile
from typing import Iterator
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comanda.model import DAILY_TARGETS_SCHEMA

_NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "rel": "http://schemas.openxmlformats.org/package/2006/relationships",
}
# Header text of each target column, as the sheet names it.
TARGET_HEADERS = (("Empresa", "company"), ("Ano", "year"), ("Mês", "month_name"), ("Dia", "day"),
                  ("Categoria", "category"), ("Meta_Diária", "target"))
_CELL_REF = re.compile(r"([A-Z]+)([0-9]+)")

# The decoder runs in Python workers; ship it by value so executors need
# only pandas and the standard library, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    root = ET.fromstring(z.read("xl/sharedStrings.xml"))
    return ["".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")) for si in root.findall("m:si", _NS)]


def _sheet_part(z: zipfile.ZipFile, sheet: str) -> str | None:
    book = ET.fromstring(z.read("xl/workbook.xml"))
    rid = None
    for s in book.iter(f"{{{_NS['m']}}}sheet"):
        if s.get("name") == sheet:
            rid = s.get(f"{{{_NS['r']}}}id")
    if rid is None:
        return None
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.findall("rel:Relationship", _NS):
        if rel.get("Id") == rid:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else f"xl/{target}"
    return None


def read_sheet(content: bytes, sheet: str = "Sheet1") -> list[list[str | None]]:
    """Cell texts of one sheet, row by row; numeric cells keep their stored text."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        part = _sheet_part(z, sheet)
        if part is None:
            return []
        strings = _shared_strings(z)
        root = ET.fromstring(z.read(part))
    rows: list[list[str | None]] = []
    for row in root.iter(f"{{{_NS['m']}}}row"):
        values: dict[int, str | None] = {}
        for pos, c in enumerate(row.findall("m:c", _NS)):
            ref = c.get("r")
            col = _column_index(_CELL_REF.match(ref).group(1)) if ref else pos
            kind = c.get("t")
            if kind == "inlineStr":
                values[col] = "".join(t.text or "" for t in c.iter(f"{{{_NS['m']}}}t"))
                continue
            v = c.find("m:v", _NS)
            if v is None or v.text is None:
                values[col] = None
            elif kind == "s":
                values[col] = strings[int(v.text)]
            else:
                values[col] = v.text
        width = max(values) + 1 if values else 0
        rows.append([values.get(i) for i in range(width)])
    return rows


def _as_int(text: str | None):
    if text is None or text == "":
        return None
    return int(float(text)) if re.fullmatch(r"-?[0-9]+(\.0+)?", text) else None


def _decode(batches: Iterator[pd.DataFrame], sheet: str) -> Iterator[pd.DataFrame]:
    names = [dst for _, dst in TARGET_HEADERS]
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"], strict=True):
            rows = read_sheet(bytes(content), sheet)
            if not rows:
                raise ValueError(f"{path}: no sheet {sheet!r} with a header row")
            header = {h: i for i, h in enumerate(rows[0]) if h is not None}
            if missing := [src for src, _ in TARGET_HEADERS if src not in header]:
                raise ValueError(f"{path}: sheet {sheet!r} lacks the columns {missing}")
            picks = [header[src] for src, _ in TARGET_HEADERS]
            out = []
            for r in rows[1:]:
                cells = [r[i] if i < len(r) else None for i in picks]
                out.append(cells)
            if out:
                pdf = pd.DataFrame(out, columns=names, dtype=object)
                pdf["year"] = pdf["year"].map(_as_int).astype("Int32")
                pdf["day"] = pdf["day"].map(_as_int).astype("Int32")
                yield pdf


def scan_targets_workbooks(spark: SparkSession, path: str, sheet: str = "Sheet1",
                           glob: str = "*.xlsx") -> DataFrame:
    """Target rows of the named sheet of every workbook under ``path``.

    A workbook without that sheet, or without one of its columns, fails the job.
    """
    files = (spark.read.format("binaryFile")
             .option("pathGlobFilter", glob)
             .option("recursiveFileLookup", "true")
             .load(path)
             .select("path", "content"))
    return files.mapInPandas(lambda it: _decode(it, sheet), DAILY_TARGETS_SCHEMA).select(
        *[F.col(f.name) for f in DAILY_TARGETS_SCHEMA.fields])
