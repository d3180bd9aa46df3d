"""Spreadsheet workbooks (.xlsx): one sheet of plain values, read and written inside Spark tasks.

Reading lists the folder with the ``binaryFile`` source and parses each
workbook in a ``mapInPandas`` task, so workbooks are read in parallel and
never pass through the driver; the caller's explicit schema is then applied
with Spark casts.  Writing groups the table and has each group's task write
its own workbooks; a manifest with a row per file is saved.  Only the parts of the
format needed for one sheet of values are handled: inline and shared strings,
numbers and booleans; styles and formulas are not.  Sheets are written as a
stream, row by row.  Paths must be a folder mounted on every executor.
"""

from __future__ import annotations

import hashlib
import io
import os
import re
import uuid
import zipfile
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter
from xml.etree import ElementTree as ET
from xml.sax.saxutils import escape

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.tasks import ship_with_tasks
from strata.plans.workspace import WorkTables, local_path

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"

_CONTENT_TYPES = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
    '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
    '<Default Extension="xml" ContentType="application/xml"/>'
    '<Override PartName="/xl/workbook.xml" '
    'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/>'
    '<Override PartName="/xl/worksheets/sheet1.xml" '
    'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/>'
    "</Types>"
)
_ROOT_RELS = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
    '<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/officeDocument" '
    'Target="xl/workbook.xml"/></Relationships>'
)
_WORKBOOK = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
    'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
    '<sheets><sheet name="Sheet1" sheetId="1" r:id="rId1"/></sheets></workbook>'
)
_WORKBOOK_RELS = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
    '<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet" '
    'Target="worksheets/sheet1.xml"/></Relationships>'
)
#: Characters that XML can't hold or changes, and underscores that would read as the start of such an escape.
_ESCAPED = re.compile("[\x00-\x08\x0b-\x1f\ufffe\uffff]|_(?=x[0-9A-Fa-f]{4}_)")
_ESCAPE = re.compile("_x([0-9A-Fa-f]{4})_")
#: Rows that the reader hands on at a time.
_READ_ROWS = 10_000


def _column_letters(i: int) -> str:
    out = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        out = chr(65 + r) + out
    return out


def _column_index(ref: str) -> int:
    n = 0
    for ch in ref:
        if not ch.isalpha():
            break
        n = n * 26 + (ord(ch.upper()) - 64)
    return n - 1


def _cell(ref: str, value) -> str:
    if value is None or (isinstance(value, float) and value != value):
        return ""
    if isinstance(value, bool):
        return f'<c r="{ref}" t="b"><v>{int(value)}</v></c>'
    if isinstance(value, (int, float)) or type(value).__name__ == "Decimal":
        return f'<c r="{ref}"><v>{value}</v></c>'
    text = escape(_ESCAPED.sub(lambda m: f"_x{ord(m[0]):04X}_", str(value)))
    return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{text}</t></is></c>'


def _row_xml(r: int, values: Sequence) -> str:
    cells = "".join(_cell(f"{_column_letters(c)}{r}", v) for c, v in enumerate(values))
    return f'<row r="{r}">{cells}</row>'


_SHEET_HEAD = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>'
)
_SHEET_TAIL = "</sheetData></worksheet>"


class WorkbookWriter:
    """Writes one .xlsx workbook row by row, so a sheet of any length needs little memory."""

    def __init__(self, target, header: Sequence[str]):
        self._zip = zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED)
        self._zip.writestr("[Content_Types].xml", _CONTENT_TYPES)
        self._zip.writestr("_rels/.rels", _ROOT_RELS)
        self._zip.writestr("xl/workbook.xml", _WORKBOOK)
        self._zip.writestr("xl/_rels/workbook.xml.rels", _WORKBOOK_RELS)
        self._sheet = self._zip.open("xl/worksheets/sheet1.xml", "w", force_zip64=True)
        self._sheet.write(_SHEET_HEAD.encode())
        self._row = 0
        self.write_row(header)
        self.rows = 0

    def write_row(self, values: Sequence) -> None:
        self._row += 1
        self.rows = self._row - 1
        self._sheet.write(_row_xml(self._row, values).encode())

    def close(self) -> None:
        self._sheet.write(_SHEET_TAIL.encode())
        self._sheet.close()
        self._zip.close()


def workbook_bytes(header: Sequence[str], rows: Iterator[Sequence]) -> bytes:
    """An .xlsx file whose first sheet holds ``header`` and then ``rows``; None is an empty cell."""
    buf = io.BytesIO()
    writer = WorkbookWriter(buf, header)
    for values in rows:
        writer.write_row(values)
    writer.close()
    return buf.getvalue()


def _first_sheet_path(z: zipfile.ZipFile) -> str:
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    sheet = wb.find("m:sheets/m:sheet", _NS)
    rid = sheet.get(f"{{{_REL_NS}}}id")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels:
        if rel.get("Id") == rid:
            target = rel.get("Target").lstrip("/")
            return target if target.startswith("xl/") else f"xl/{target}"
    return "xl/worksheets/sheet1.xml"


def _plain(element: ET.Element) -> str:
    """The text in an element, with escaped characters restored."""
    text = "".join(t.text or "" for t in element.iter(f"{{{_NS['m']}}}t"))
    return _ESCAPE.sub(lambda m: chr(int(m[1], 16)), text)


def first_sheet_rows(data: bytes) -> Iterator[list[str | None]]:
    """The rows of the first sheet one by one, as text (None for empty cells), header row included."""
    with zipfile.ZipFile(io.BytesIO(data)) as z:
        shared: list[str] = []
        if "xl/sharedStrings.xml" in z.namelist():
            shared = [_plain(si) for si in ET.fromstring(z.read("xl/sharedStrings.xml")).findall("m:si", _NS)]
        with z.open(_first_sheet_path(z)) as sheet:
            for _, row in ET.iterparse(sheet):
                if row.tag != f"{{{_NS['m']}}}row":
                    continue
                values: dict[int, str | None] = {}
                for c in row.findall("m:c", _NS):
                    kind = c.get("t")
                    if kind == "inlineStr":
                        text = _plain(c)
                    else:
                        v = c.find("m:v", _NS)
                        text = None if v is None else v.text
                        if kind == "s" and text is not None:
                            text = shared[int(text)]
                    values[_column_index(c.get("r"))] = text
                yield [values.get(i) for i in range(max(values, default=-1) + 1)]
                row.clear()


def read_workbooks(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Every .xlsx workbook below ``folder``: first sheet, header row, values cast to ``schema``.

    Columns are matched to the header by name; cells missing from a row are
    null.  Timestamp columns are read as UTC ``yyyy-MM-dd HH:mm:ss`` text.
    """
    names = [f.name for f in schema.fields]
    text_schema = T.StructType([T.StructField(n, T.StringType()) for n in names])

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for content in pdf["content"]:
                rows = first_sheet_rows(bytes(content))
                pos = {h: i for i, h in enumerate(next(rows, [])) if h is not None}
                out = []
                for r in rows:
                    out.append([r[pos[n]] if n in pos and pos[n] < len(r) else None for n in names])
                    if len(out) == _READ_ROWS:
                        yield pd.DataFrame(out, columns=names, dtype=object)
                        out = []
                yield pd.DataFrame(out, columns=names, dtype=object)

    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.xlsx")
        .load(folder)
        .select("content")
    )
    raw = files.mapInPandas(parse, text_schema)
    from strata.functions.dates import parse_utc_text

    typed = []
    for f in schema.fields:
        col = F.col(f.name)
        if isinstance(f.dataType, T.TimestampType):
            typed.append(parse_utc_text(col).alias(f.name))
        elif isinstance(f.dataType, T.StringType):
            typed.append(col)
        else:
            typed.append(col.try_cast(f.dataType).alias(f.name))
    return raw.select(typed)


def write_workbooks(
    df: DataFrame, group_col: str, folder: str, columns: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Write one workbook per value of ``group_col`` (header ``columns``, rows in ``order_by`` order).

    The workbooks exist when this returns.  The result is the saved manifest ``(group, path, rows)``; reading it
    writes nothing.  Rows are partitioned by group and sorted within partitions, and each task streams its groups
    into their workbooks one row at a time, so a group's size is bounded by disk, not by memory.  A workbook gets
    its name once it is whole, so a task that is lost or runs twice leaves no half-written one.  Timestamps
    should already be text, as spreadsheets have no time zone.
    """
    base = local_path(folder)
    cols = list(columns)
    manifest = T.StructType(
        [T.StructField(group_col, T.StringType()), T.StructField("path", T.StringType()), T.StructField("rows", T.LongType())]
    )
    ordered = df.select(*cols).repartition(group_col).sortWithinPartitions(
        F.col(group_col), *[F.col(c).asc_nulls_last() for c in order_by]
    )

    def path_for(key) -> str:
        safe = re.sub(r"[^A-Za-z0-9_.-]", "_", str(key))[:100]
        # a missing key and the text None are two groups
        return os.path.join(base, f"{safe}-{hashlib.md5(repr(key).encode()).hexdigest()[:16]}.xlsx")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.makedirs(base, exist_ok=True)
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for key, group in groupby(rows, itemgetter(cols.index(group_col))):
            path = path_for(key)
            n = write_whole(path, cols, group)
            name = None if key is None else str(key)
            yield pa.RecordBatch.from_arrays([pa.array([name], pa.string()), pa.array([path]), pa.array([n])], manifest.names)

    return WorkTables(df.sparkSession, "workbooks").save(ordered.mapInArrow(write, manifest), "manifest")


def write_whole(path: str, header: Sequence[str], rows: Iterable[Sequence]) -> int:
    """Write a workbook under a name of its own and rename it to ``path`` at the end; returns the number of rows."""
    unfinished = f"{path}.{uuid.uuid4().hex}.part"
    try:
        writer = WorkbookWriter(unfinished, header)
        for values in rows:
            writer.write_row(values)
        writer.close()
        os.replace(unfinished, path)
    except BaseException:
        if os.path.exists(unfinished):
            os.remove(unfinished)
        raise
    return writer.rows


ship_with_tasks(__name__)
