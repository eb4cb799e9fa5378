"""Spreadsheet workbooks (.xlsx): the first sheet of every file in a folder.

Files are listed with Spark's ``binaryFile`` source and parsed on the executors
(``mapInPandas``), one file per parse, so a folder of many workbooks loads in
parallel. A single .xlsx file cannot be split, so each file must fit in one
task. Cells come back as text; callers type them by name afterwards.

Only the parts of the format that hold values are read: shared and inline
strings, numbers, booleans and formula results. Empty cells are NULL.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator, Sequence
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
DOC_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
CHUNK_ROWS = 10_000


def _column_index(ref: str) -> int:
    n = 0
    for ch in re.match(r"[A-Z]+", ref).group():
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _first_sheet_path(book: zipfile.ZipFile) -> str:
    workbook = ET.fromstring(book.read("xl/workbook.xml"))
    first = next(workbook.iter(f"{MAIN}sheet"))
    rel_id = first.get(f"{DOC_REL}id")
    rels = ET.fromstring(book.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iter(f"{PKG_REL}Relationship"):
        if rel.get("Id") == rel_id:
            target = rel.get("Target").lstrip("/")
            return target if target.startswith("xl/") else f"xl/{target}"
    raise ValueError("workbook lists no first sheet")


def _shared_strings(book: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in book.namelist():
        return []
    root = ET.fromstring(book.read("xl/sharedStrings.xml"))
    return ["".join(t.text or "" for t in si.iter(f"{MAIN}t")) for si in root.iter(f"{MAIN}si")]


def _cell_text(cell: ET.Element, shared: list[str]) -> str | None:
    kind = cell.get("t")
    if kind == "inlineStr":
        return "".join(t.text or "" for t in cell.iter(f"{MAIN}t"))
    value = cell.find(f"{MAIN}v")
    if value is None or value.text is None:
        return None
    if kind == "s":
        return shared[int(value.text)]
    if kind == "b":
        return "true" if value.text == "1" else "false"
    if kind in ("str", "e"):
        return value.text
    text = value.text
    try:
        number = float(text)
    except ValueError:
        return text
    if number.is_integer() and abs(number) < 2**53:
        return str(int(number))
    return text


def sheet_rows(content: bytes) -> Iterator[list[str | None]]:
    """Rows of the first sheet of an .xlsx file, each a list of cell texts by column."""
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        shared = _shared_strings(book)
        sheet = ET.fromstring(book.read(_first_sheet_path(book)))
    for row in sheet.iter(f"{MAIN}row"):
        cells: dict[int, str | None] = {}
        for cell in row.iter(f"{MAIN}c"):
            ref = cell.get("r")
            idx = _column_index(ref) if ref else len(cells)
            cells[idx] = _cell_text(cell, shared)
        width = max(cells) + 1 if cells else 0
        yield [cells.get(i) for i in range(width)]


def _parse_files(columns: Sequence[str]):
    names = ["workbook", "sheet_row", *columns]

    def parse(batches):
        for files in batches:
            for path, content in zip(files["path"], files["content"]):
                rows = sheet_rows(bytes(content))
                header = next(rows, [])
                where = {name: i for i, name in enumerate(header) if name is not None}
                book = path.rstrip("/").rsplit("/", 1)[-1]
                chunk = []
                for n, row in enumerate(rows, start=2):
                    values = [row[where[c]] if c in where and where[c] < len(row) else None for c in columns]
                    chunk.append([book, n, *values])
                    if len(chunk) >= CHUNK_ROWS:
                        yield pd.DataFrame(chunk, columns=names)
                        chunk = []
                if chunk:
                    yield pd.DataFrame(chunk, columns=names)

    return parse


def read_workbooks(
    spark: SparkSession, folder: str, columns: Sequence[str], file_glob: str = "*.xlsx"
) -> DataFrame:
    """First-sheet rows of every workbook in ``folder``; row 1 is the header.

    Returns ``workbook`` (file name), ``sheet_row`` (row number in the sheet)
    and the requested header ``columns`` as text; a header missing from a file
    gives NULLs.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", file_glob).load(folder)
    schema = ", ".join(["workbook string", "sheet_row int", *[f"`{c}` string" for c in columns]])
    return files.select("path", "content").mapInPandas(_parse_files(columns), schema)
