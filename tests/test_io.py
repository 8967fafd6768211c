"""Sources and sinks: round trips with small files written by the test."""

import json
import os
import zipfile

from pyspark.sql import functions as F

from kestrel.operators.clean import align_columns
from kestrel.sources import files
from kestrel.sources.files import read_labeled_text, read_trials


def test_trials_round_trip_list_single_and_broken(spark, tmp_path):
    good = [{"parameters": {"n_neighbors": "37", "p": "1"},
             "metrics": {"mean_score": 0.75, "std_score": 0.007, "scores": [0.74, 0.75, 0.76, 0.75, 0.75]}}]
    (tmp_path / "a.json").write_text(json.dumps(good))
    (tmp_path / "b.json").write_text(json.dumps(good[0]))
    # A result file cut off while being written.
    (tmp_path / "c.json").write_text('{"parameters": {"p": "2"}, "metrics": {"mean_')
    rows = read_trials(spark, str(tmp_path / "*.json")).collect()
    assert len(rows) == 2
    assert all(r["metrics"]["scores"] == good[0]["metrics"]["scores"] for r in rows)


def test_labeled_text_by_position(spark, tmp_path):
    path = tmp_path / "ext.csv"
    # Made-up export rows; the header names differ from ours on purpose.
    path.write_text('\ufeffid,title,label,extra\n7,"a, quoted title",1,x\n8,,-1,y\n9,bad label,pos,z\n10,t, 1 ,w\n',
                    encoding="utf-8")
    ok, rejected = read_labeled_text(spark, str(path))
    got = sorted((r["doc_id"], r["news_title"], r["sentiment"]) for r in ok.collect())
    assert got == [("10", "t", 1), ("7", "a, quoted title", 1), ("8", "", -1)]
    assert [r["doc_id"] for r in rejected.collect()] == ["9"]


def test_align_columns(spark):
    df = spark.createDataFrame([(1, 2.0, "x")], "a int, b double, extra string")
    out = align_columns(df, ["b", "missing", "a"])
    assert out.columns == ["b", "missing", "a"] and out.first()["missing"] == 0


def test_workbook_rows_come_in_parts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(files, "WORKBOOK_BATCH", 2)
    ns = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    # Made-up cells: a shared string, an inline string, a number, a gap and an empty row.
    sheet = ('<row r="1"><c r="A1" t="s"><v>0</v></c></row><row r="2"><c r="A2"><v>7</v></c><c r="B2" t="s"><v>1</v></c><c r="C2"><v>1</v></c></row>'
             '<row r="3"><c r="A3"><v>8</v></c><c r="C3" t="inlineStr"><is><t>x</t></is></c></row><row r="4"></row>')
    with zipfile.ZipFile(tmp_path / "a.xlsx", "w") as book:
        book.writestr("xl/workbook.xml", f'<workbook xmlns="{ns}" xmlns:r="{rel}"><sheets><sheet name="a" sheetId="1" r:id="r1"/></sheets></workbook>')
        book.writestr("xl/_rels/workbook.xml.rels", '<Relationships><Relationship Id="r1" Target="worksheets/sheet1.xml"/></Relationships>')
        book.writestr("xl/sharedStrings.xml", f'<sst xmlns="{ns}"><si><t>id</t></si><si><t>a title</t></si></sst>')
        book.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{ns}"><sheetData>{sheet}</sheetData></worksheet>')
    rows = files.workbook_rows((tmp_path / "a.xlsx").read_bytes())
    assert next(rows) == ["id"] and next(rows) == ["7", "a title", "1"]  # no need to read the whole sheet first
    got = [tuple(r)[1:] for r in files.read_workbooks(spark, str(tmp_path / "*.xlsx")).orderBy("row_number").collect()]
    assert got == [(2, "7", "a title", "1"), (3, "8", None, "x"), (4, None, None, None)]
