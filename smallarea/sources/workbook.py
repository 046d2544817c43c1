"""Bulk ingest of spreadsheet workbooks (.xlsx, .xlsm) from a folder.

Spark lists and reads the files with the ``binaryFile`` source, and each task
decodes its own files with ``mapInArrow``: a workbook is a zip of XML parts,
read here with ``zipfile`` and ``xml.etree``. Work is parallel across files;
a single workbook is decoded by one task, since a zip cannot be split.

The decoded cells come out long, one row per non-empty cell, so workbooks of
different shapes share one schema. ``sheet_table`` turns the cells of
like-shaped sheets into one wide table named by the header row.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator, Sequence
from xml.etree import ElementTree as ET

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from smallarea.session import scratch_path

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_CELL_REF = re.compile(r"([A-Z]+)([0-9]+)")

CELL_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType(), False),
        T.StructField("sheet", T.StringType(), False),
        T.StructField("sheet_index", T.IntegerType(), False),
        T.StructField("row", T.IntegerType(), False),
        T.StructField("col", T.IntegerType(), False),
        T.StructField("value", T.StringType(), True),
    ]
)


def column_number(letters: str) -> int:
    """1-based column number of a column name such as ``A`` or ``AB``."""
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - ord("A") + 1)
    return n


def _text(element) -> str:
    return "".join(t.text or "" for t in element.iter(f"{_MAIN}t"))


def _sheets(archive: zipfile.ZipFile) -> list[tuple[int, str, str]]:
    """(position, name, part path) of each sheet, in workbook order."""
    rels = ET.fromstring(archive.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.iter(f"{_PKG_REL}Relationship")}
    book = ET.fromstring(archive.read("xl/workbook.xml"))
    out = []
    for position, sheet in enumerate(book.iter(f"{_MAIN}sheet"), start=1):
        target = targets[sheet.get(f"{_REL}id")]
        part = target.lstrip("/") if target.startswith("/") else f"xl/{target}"
        out.append((position, sheet.get("name"), part))
    return out


def _shared_strings(archive: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in archive.namelist():
        return []
    root = ET.fromstring(archive.read("xl/sharedStrings.xml"))
    return [_text(si) for si in root.iter(f"{_MAIN}si")]


def _selected(sheets: list[tuple[int, str, str]], wanted: Sequence[str | int] | None) -> list[tuple[int, str, str]]:
    if not wanted:
        return sheets
    keep = []
    for position, name, part in sheets:
        if name in wanted or position in wanted:
            keep.append((position, name, part))
    return keep


def decode_workbook(path: str, content: bytes, wanted: Sequence[str | int] | None) -> Iterator[tuple]:
    """Cells (path, sheet, sheet_index, row, col, value) of the chosen sheets of one workbook.

    Shared and inline strings, booleans, numbers and the cached values of
    formulas are read; cells with no value are skipped.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        strings = _shared_strings(archive)
        for position, name, part in _selected(_sheets(archive), wanted):
            with archive.open(part) as stream:
                row_number = col = 0
                for event, element in ET.iterparse(stream, events=("start", "end")):
                    if element.tag == f"{_MAIN}row":
                        if event == "start":
                            # Rows and cells without a reference follow the one before.
                            row_number, col = int(element.get("r") or row_number + 1), 0
                        else:
                            element.clear()
                        continue
                    if event == "start":
                        continue
                    if element.tag != f"{_MAIN}c":
                        continue
                    ref = element.get("r")
                    kind = element.get("t", "n")
                    if kind == "inlineStr":
                        node = element.find(f"{_MAIN}is")
                        value = _text(node) if node is not None else None
                    else:
                        node = element.find(f"{_MAIN}v")
                        value = node.text if node is not None else None
                        if value is not None and kind == "s":
                            value = strings[int(value)]
                        elif value is not None and kind == "b":
                            value = "TRUE" if value == "1" else "FALSE"
                    if ref:
                        letters, digits = _CELL_REF.match(ref).groups()
                        col, row_number = column_number(letters), int(digits)
                    else:
                        col += 1
                    if value is not None:
                        yield (path, name, position, row_number, col, value)


def _workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Path and content of every .xlsx and .xlsm workbook under ``folder``."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xls[xm]").option("recursiveFileLookup", "true")
    return files.load(folder).select("path", "content")


def read_workbook_cells(
    spark: SparkSession, folder: str, sheets: Sequence[str | int] | None = None, batch_rows: int = 50_000
) -> DataFrame:
    """Cells of every .xlsx and .xlsm workbook under ``folder``; ``sheets`` picks sheets by name or 1-based position."""
    wanted = list(sheets) if sheets else None
    arrow_schema = pa.schema(
        [
            ("path", pa.string()),
            ("sheet", pa.string()),
            ("sheet_index", pa.int32()),
            ("row", pa.int32()),
            ("col", pa.int32()),
            ("value", pa.string()),
        ]
    )

    def to_batch(cells: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*cells))
        return pa.RecordBatch.from_arrays(
            [pa.array(col, type=field.type) for col, field in zip(columns, arrow_schema)], schema=arrow_schema
        )

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer: list[tuple] = []
        for batch in batches:
            paths = batch.column("path").to_pylist()
            contents = batch.column("content").to_pylist()
            for path, content in zip(paths, contents):
                for cell in decode_workbook(path, content, wanted):
                    buffer.append(cell)
                    if len(buffer) >= batch_rows:
                        yield to_batch(buffer)
                        buffer = []
        if buffer:
            yield to_batch(buffer)

    return _workbooks(spark, folder).mapInArrow(decode, CELL_SCHEMA)


def _headers(cells: DataFrame, header_row: int) -> DataFrame:
    """Cleaned header names by sheet and column; where a name repeats, the second becomes ``name_2`` and so on."""
    clean = cells.where(F.col("row") == header_row).select("path", "sheet", "col", F.regexp_replace(F.trim("value"), " ", "_").alias("name"))
    nth = F.row_number().over(Window.partitionBy("path", "sheet", "name").orderBy("col"))
    return clean.withColumn("nth", nth).select(
        "path", "sheet", "col", F.when(F.col("nth") == 1, F.col("name")).otherwise(F.concat_ws("_", "name", "nth")).alias("name")
    )


def require_headers(cells: DataFrame, columns: Sequence[str], header_row: int = 1, workbooks: DataFrame | None = None) -> None:
    """Fail if a sheet lacks one of ``columns`` in its header row, or the row itself, naming file, sheet and columns.

    With ``workbooks``, a table of paths, a workbook that has no cell at all fails as well.
    """
    headers = _headers(cells, header_row).groupBy("path", "sheet").agg(F.collect_set("name").alias("found"))
    sheets = cells.select("path", "sheet").distinct()
    if workbooks is not None:
        sheets = workbooks.select("path").join(sheets, "path", "left")
    absent = F.array_except(F.array(*[F.lit(c) for c in columns]), F.coalesce("found", F.array().cast("array<string>")))
    lacking = sheets.join(headers, ["path", "sheet"], "left").select("path", "sheet", absent.alias("absent")).where(F.size("absent") > 0)
    first = lacking.orderBy("path", "sheet").first()
    if first and first.sheet is None:
        raise ValueError(f"{first.path} lacks the sheet, or has nothing on it")
    if first:
        raise ValueError(f"sheet {first.sheet} of {first.path} lacks required column(s): {', '.join(first.absent)}")


def _wide(cells: DataFrame, names: Sequence[str], header_row: int = 1) -> DataFrame:
    body = cells.where(F.col("row") > header_row).join(_headers(cells, header_row), ["path", "sheet", "col"])
    return body.groupBy("path", "sheet", "row").pivot("name", names).agg(F.first("value"))


def sheet_table(cells: DataFrame, header_row: int = 1, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per sheet row below the header, one string column per header name.

    Header names are cleaned (outer whitespace stripped, inner spaces to
    underscores). ``columns`` picks some of them, and each sheet must then
    have them all. Without it, the names are read first, as they fix the
    output schema.
    """
    if columns:
        names = list(columns)
        require_headers(cells, names, header_row)
    else:
        names = [r.name for r in _headers(cells, header_row).select("name").distinct().orderBy("name").collect()]
    return _wide(cells, names, header_row)


def read_sheets(spark: SparkSession, folder: str, sheet: str | int, columns: Sequence[str]) -> DataFrame:
    """The named columns, as text, of one sheet (by name or 1-based position) of every workbook under ``folder``.

    Workbooks are decoded once, to a table in the session's shared folder. One
    that lacks the sheet, its header row or a column is an error that names it.
    """
    path = scratch_path(spark, "cells")
    read_workbook_cells(spark, folder, [sheet]).write.parquet(path)
    cells = spark.read.parquet(path)
    workbooks = _workbooks(spark, folder).select("path")
    if workbooks.isEmpty():
        raise ValueError(f"no workbook under {folder}")
    require_headers(cells, columns, workbooks=workbooks)
    return _wide(cells, list(columns)).select(*columns)
