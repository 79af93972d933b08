"""Source scanners: JSON payload files, target workbooks, missing tables.

The payloads and the workbook below are made up for the test.
"""

import io
import gzip
import json
import logging
import os
import tempfile
import zipfile

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from comanda.model import CHECK_LINES_SCHEMA
from comanda.sources.payloads import scan_sales_json
from comanda.sources.tables import scan_or_empty
from comanda.sources.workbooks import read_sheet, scan_targets_workbooks


def test_json_payloads_keep_text_and_exact_amounts(spark):
    folder = tempfile.mkdtemp(prefix="comanda-json-")
    records = [
        {"conta": "7", "Empresa": "Unidade 1 ", "Ano": 2025, "Mes": 3, "Dia": 1, "Data": "01/03/2025",
         "Categoria": "Laçador", "QTD": 0.405, "TotalLiq": 16.56, "servico": None},
        {"conta": None, "Empresa": None, "Ano": None, "Mes": None, "Dia": None, "Data": None,
         "Categoria": None, "QTD": None, "TotalLiq": None, "servico": None},
    ]
    with open(os.path.join(folder, "a.json"), "w", encoding="utf-8") as f:
        json.dump(records[:1], f, ensure_ascii=False)
    with open(os.path.join(folder, "b.json"), "w", encoding="utf-8") as f:
        json.dump(records[1:], f)
    got = sorted(scan_sales_json(spark, folder).collect(), key=lambda r: r["check_id"] or "")
    assert len(got) == 2
    assert got[1]["company"] == "Unidade 1 " and got[1]["category"] == "Laçador"
    assert str(got[1]["qty"]) == "0.4050" and got[1]["service"] is None
    assert all(v is None for v in got[0].asDict().values())


def test_compressed_payload_files_are_read_and_checked(spark, tmp_path):
    with gzip.open(tmp_path / "a.json.gz", "wt", encoding="utf-8") as f:
        json.dump([{"conta": "7", "Categoria": "Laçador", "QTD": 2}], f, ensure_ascii=False)
    row = scan_sales_json(spark, str(tmp_path), "*.json.gz").collect()
    assert [(r["check_id"], r["category"], float(r["qty"])) for r in row] == [("7", "Laçador", 2.0)]
    with gzip.open(tmp_path / "b.json.gz", "wt") as f:
        f.write('[{"conta": "1", "QTD": 2')
    with pytest.raises((PySparkException, Py4JJavaError)):
        scan_sales_json(spark, str(tmp_path), "*.json.gz").collect()


def test_malformed_json_file_fails_the_job(spark):
    folder = tempfile.mkdtemp(prefix="comanda-json-")
    with open(os.path.join(folder, "cut.json"), "w") as f:
        f.write('[{"conta": "1", "QTD": 2')
    with pytest.raises((PySparkException, Py4JJavaError)):
        scan_sales_json(spark, folder).collect()


def test_missing_table_gives_empty_frame_and_warning(spark, caplog):
    path = os.path.join(tempfile.mkdtemp(prefix="comanda-missing-"), "nothing_here.parquet")
    with caplog.at_level(logging.WARNING):
        df = scan_or_empty(spark, path, CHECK_LINES_SCHEMA)
    assert df.schema == CHECK_LINES_SCHEMA and df.count() == 0
    assert path in caplog.text


def _tiny_workbook() -> bytes:
    """A two-sheet workbook: the data sheet is the second one and uses inline and shared strings."""
    sheet = ('<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>'
             '<row r="1">' + "".join(f'<c r="{c}1" t="s"><v>{i}</v></c>' for i, c in enumerate("ABCDEF")) + "</row>"
             '<row r="2"><c r="A2" t="inlineStr"><is><t>Unidade 2 </t></is></c><c r="B2"><v>2026</v></c>'
             '<c r="C2" t="s"><v>6</v></c><c r="D2"><v>5</v></c><c r="E2" t="s"><v>7</v></c>'
             '<c r="F2" t="s"><v>8</v></c></row>'
             '<row r="3"><c r="A3" t="s"><v>9</v></c><c r="D3"><v>6</v></c></row>'
             "</sheetData></worksheet>")
    strings = ["Empresa", "Ano", "Mês", "Dia", "Categoria", "Meta_Diária", "Janeiro", "Tche", "118,2", "X"]
    sst = ('<sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
           + "".join(f"<si><t>{s}</t></si>" for s in strings) + "</sst>")
    book = ('<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
            'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"><sheets>'
            '<sheet name="Resumo" sheetId="1" r:id="rId1"/><sheet name="Sheet1" sheetId="2" r:id="rId2"/>'
            "</sheets></workbook>")
    rels = ('<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId1" Target="worksheets/sheet1.xml" Type="ws"/>'
            '<Relationship Id="rId2" Target="worksheets/sheet2.xml" Type="ws"/></Relationships>')
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", book)
        z.writestr("xl/_rels/workbook.xml.rels", rels)
        z.writestr("xl/worksheets/sheet1.xml", sheet.replace("Unidade 2 ", "decoy"))
        z.writestr("xl/worksheets/sheet2.xml", sheet)
        z.writestr("xl/sharedStrings.xml", sst)
    return buf.getvalue()


def test_read_sheet_picks_the_named_sheet():
    got = read_sheet(_tiny_workbook(), "Sheet1")
    assert got[1] == ["Unidade 2 ", "2026", "Janeiro", "5", "Tche", "118,2"]
    assert got[2] == ["X", None, None, "6"]
    assert read_sheet(_tiny_workbook(), "Missing") == []


def test_scan_targets_workbooks(spark):
    folder = tempfile.mkdtemp(prefix="comanda-xlsx-")
    for name in ("a.xlsx", "b.xlsx"):
        with open(os.path.join(folder, name), "wb") as f:
            f.write(_tiny_workbook())
    got = sorted(tuple(r) for r in scan_targets_workbooks(spark, folder).collect())
    assert got == [("Unidade 2 ", 2026, "Janeiro", 5, "Tche", "118,2")] * 2 + [("X", None, None, 6, None, None)] * 2
