"""File sources: labelled-text CSV exports, spreadsheet workbooks and trial result files."""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator
from itertools import batched
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BOM = "\ufeff"  # UTF-8 byte-order mark


def read_labeled_text(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read a labelled-text CSV by column position: (id, title, label).

    All fields are read as text; a leading byte-order mark is stripped from
    the first field; rows whose third field is an integer after trimming are
    accepted, the rest come back separately with their raw fields.
    """
    raw = (spark.read.option("header", True).option("multiLine", True).option("escape", '"')
           .option("encoding", "UTF-8").csv(path))
    first, second, third = raw.columns[:3]
    fields = raw.select(F.regexp_replace(F.col(f"`{first}`"), "^" + BOM, "").alias("doc_id"),
                        F.col(f"`{second}`").alias("news_title"), F.col(f"`{third}`").alias("raw_label"))
    parsed = fields.withColumn("sentiment", F.trim(F.col("raw_label")).try_cast("int"))
    ok = F.col("sentiment").isNotNull() & F.trim(F.col("raw_label")).rlike(r"^[+-]?\d+$")
    accepted = parsed.where(ok).select("doc_id", F.coalesce("news_title", F.lit("")).alias("news_title"),
                                       "sentiment")
    rejected = parsed.where(~F.coalesce(ok, F.lit(False))).select("doc_id", "news_title", "raw_label")
    return accepted, rejected


# ------------------------------------------------------------------ headered tables

#: Fields that stand for a missing value.
MISSING = ["", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None"]


def column_types(texts: DataFrame) -> T.StructType:
    """The narrowest of bigint, double and string that holds every value of each text column.

    One aggregation reads all columns; each task sends one row of flags.  Columns without a value stay strings.
    """
    flags = []
    for name in texts.columns:
        value = F.col(f"`{name}`")
        flags += [F.count(value).alias(f"{name} n"), F.count(F.when(value.rlike(r"^[+-]?\d+$"), value.try_cast("long"))).alias(f"{name} long"),
                  F.count(value.try_cast("double")).alias(f"{name} double")]
    row = texts.agg(*flags).first()

    def kind(name: str) -> T.DataType:
        n = row[f"{name} n"]
        return T.LongType() if n and row[f"{name} long"] == n else T.DoubleType() if n and row[f"{name} double"] == n else T.StringType()

    return T.StructType([T.StructField(name, kind(name)) for name in texts.columns])


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None, index: str = "row_id",
             missing: list[str] = MISSING) -> DataFrame:
    """Read a headered UTF-8 CSV export, columns by name whatever their order.

    A column without a header is called ``index``, and dots in names become
    underscores.  With a ``schema`` the result has its columns and types, absent columns being null;
    a value that doesn't fit its type is an error.  Without one, types are inferred from all values.
    Fields equal to one of ``missing`` are null in every column; all other text stays as it is.
    Quoted fields may hold commas, doubled quotes and line breaks.  All files of a folder share one header.
    """
    raw = (spark.read.option("header", True).option("multiLine", True).option("escape", '"').option("encoding", "UTF-8")
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    names = [re.sub(r"^_c\d+$", index, name.lstrip(BOM)).replace(".", "_") for name in raw.columns]
    texts = raw.toDF(*names)
    texts = texts.select(*(F.when(~F.col(f"`{name}`").isin(missing), F.col(f"`{name}`")).alias(name) for name in names))
    schema = schema or column_types(texts)
    return texts.select(*((F.col(f"`{f.name}`") if f.name in names else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema))


# ------------------------------------------------------------------ workbooks

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _first_sheet_name(zf: zipfile.ZipFile) -> str:
    wb = ElementTree.fromstring(zf.read("xl/workbook.xml"))
    sheet = wb.find("m:sheets/m:sheet", _NS)
    rel_id = sheet.get(_REL_NS)
    rels = ElementTree.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    for rel in rels:
        if rel.get("Id") == rel_id:
            target = rel.get("Target").lstrip("/")
            return target if target.startswith("xl/") else "xl/" + target
    return "xl/worksheets/sheet1.xml"


def workbook_rows(content: bytes) -> Iterator[list[str | None]]:
    """Plain cell values of the first sheet (shared strings, inline strings, numbers, booleans), row by row."""
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        shared = []
        if "xl/sharedStrings.xml" in zf.namelist():
            sst = ElementTree.fromstring(zf.read("xl/sharedStrings.xml"))
            for si in sst.findall("m:si", _NS):
                shared.append("".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")))
        with zf.open(_first_sheet_name(zf)) as sheet:
            for _, row in ElementTree.iterparse(sheet):
                if row.tag == f"{{{_NS['m']}}}row":
                    yield _row_values(row, shared)
                    row.clear()


def _row_values(row: ElementTree.Element, shared: list[str]) -> list[str | None]:
    cells: dict[int, str | None] = {}
    for c in row.findall("m:c", _NS):
        kind = c.get("t")
        v = c.find("m:v", _NS)
        if kind == "s" and v is not None:
            value = shared[int(v.text)]
        elif kind == "inlineStr":
            value = "".join(t.text or "" for t in c.iter(f"{{{_NS['m']}}}t"))
        else:
            value = v.text if v is not None else None
        cells[_column_index(c.get("r"))] = value
    return [cells.get(i) for i in range(max(cells, default=-1) + 1)]


#: Rows of a workbook that are handed on together.
WORKBOOK_BATCH = 10_000
WORKBOOK_SCHEMA = T.StructType([
    T.StructField("source", T.StringType()), T.StructField("row_number", T.IntegerType()),
    T.StructField("doc_id", T.StringType()), T.StructField("news_title", T.StringType()),
    T.StructField("label", T.StringType()),
])


def read_workbooks(spark: SparkSession, pattern: str) -> DataFrame:
    """One table from a folder of workbooks: first sheet, header in row 1, first three columns.

    Files are spread over tasks with the binary file source; each task parses
    its own workbooks with the standard library, so no file passes through
    the driver.
    """
    files = spark.read.format("binaryFile").load(pattern).select("path", "content")

    def parse(batches):
        for pdf in batches:
            for path, content in zip(pdf["path"], pdf["content"]):
                rows = ((path, i, *(r + [None, None, None])[:3]) for i, r in enumerate(workbook_rows(bytes(content)), start=1) if i > 1)
                for part in batched(rows, WORKBOOK_BATCH):
                    yield pd.DataFrame(part, columns=[f.name for f in WORKBOOK_SCHEMA.fields])

    return files.mapInPandas(parse, WORKBOOK_SCHEMA)


TRIAL_FILE_SCHEMA = T.StructType([
    T.StructField("parameters", T.MapType(T.StringType(), T.StringType())),
    T.StructField("metrics", T.StructType([
        T.StructField("mean_score", T.DoubleType()), T.StructField("std_score", T.DoubleType()),
        T.StructField("scores", T.ArrayType(T.DoubleType()))])),
    T.StructField("_corrupt_record", T.StringType()),
])


def read_trials(spark: SparkSession, pattern: str, schema: T.StructType = TRIAL_FILE_SCHEMA) -> DataFrame:
    """Trial records from result files holding either one object or a list of objects.

    Files are parsed whole (``multiLine``); a top-level list yields one row per
    element.  Records that do not parse land in ``_corrupt_record`` and are
    dropped, together with whole malformed files, which is how a partly
    written result file is skipped.
    """
    rows = (spark.read.schema(schema).option("multiLine", True).option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", "_corrupt_record").json(pattern)
            .withColumn("source", F.input_file_name()))
    return rows.where(F.col("_corrupt_record").isNull()).drop("_corrupt_record")
