"""Plate workbooks (``.xlsx``) read as rows of text cells.

A workbook is a zip of XML parts; only the first worksheet is read, row by row.
The reader runs on executors through ``mapInArrow`` over ``binaryFile`` rows, so
the work spreads by file.  Cells are returned as text: shared and inline
strings, numbers without a spurious ``.0``, and date-formatted serial numbers
as ``yyyy-MM-dd``.  A damaged workbook gives its error instead of rows."""

from __future__ import annotations

import datetime as dt
import io
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree as ET

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vivarium.sources.files import decoded_path
from vivarium.sources.tables import PLATE_SHEET_COLUMNS

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
# Built-in number formats that display dates.
_DATE_FORMAT_IDS = set(range(14, 23)) | {45, 46, 47}
_EXCEL_EPOCH = dt.date(1899, 12, 30)

# Workbook headers that name a plate-sheet column differently.
_HEADER_NAMES = {"platepos": "plate_pos", "well_row": "row", "well_column": "column"}


def _col_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _first_sheet_name(z: zipfile.ZipFile) -> str:
    try:
        wb = ET.fromstring(z.read("xl/workbook.xml"))
        rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        first = wb.find("m:sheets/m:sheet", _NS)
        target = {r.get("Id"): r.get("Target") for r in rels}[first.get(_REL)]
        return "xl/" + target.lstrip("/").removeprefix("xl/")
    except (KeyError, AttributeError):
        return "xl/worksheets/sheet1.xml"


def _date_styles(z: zipfile.ZipFile) -> set:
    try:
        styles = ET.fromstring(z.read("xl/styles.xml"))
    except KeyError:
        return set()
    custom = {
        int(f.get("numFmtId")) for f in styles.findall("m:numFmts/m:numFmt", _NS)
        if re.search(r"[dy]", re.sub(r'"[^"]*"|\[[^\]]*\]', "", f.get("formatCode", "")).lower())
    }
    xfs = styles.findall("m:cellXfs/m:xf", _NS)
    return {i for i, xf in enumerate(xfs) if int(xf.get("numFmtId", 0)) in (_DATE_FORMAT_IDS | custom)}


def _number_text(v: str) -> str:
    try:
        f = float(v)
    except ValueError:
        return v
    return str(int(f)) if f.is_integer() and "e" not in v.lower() else v


def _elements(part: io.BufferedIOBase, name: str) -> Iterator[ET.Element]:
    """The elements of one kind of an XML part, each dropped before the next one is read."""
    tag, root = f"{{{_NS['m']}}}{name}", None
    for event, element in ET.iterparse(part, ["start", "end"]):
        root = element if root is None else root
        if event == "end" and element.tag == tag:
            yield element
            element.clear()
            for parent in [root, *root]:
                if len(parent) and parent[-1] is element:
                    parent.remove(element)


def _texts(element: ET.Element) -> str:
    return "".join(t.text or "" for t in element.iter(f"{{{_NS['m']}}}t"))


def read_first_sheet(data: bytes) -> Iterator[tuple[int, list[str | None]]]:
    """Number and cells (text or None) of each row of the first worksheet of an .xlsx file."""
    with zipfile.ZipFile(io.BytesIO(data)) as z:
        shared = []
        if "xl/sharedStrings.xml" in z.namelist():
            with z.open("xl/sharedStrings.xml") as part:
                shared = [_texts(item) for item in _elements(part, "si")]
        dates, last = _date_styles(z), 0
        with z.open(_first_sheet_name(z)) as part:
            for r in _elements(part, "row"):
                cells = {}
                for i, c in enumerate(r.findall("m:c", _NS)):
                    ref, kind = c.get("r"), c.get("t")
                    v = c.find("m:v", _NS)
                    if kind == "s" and v is not None:
                        text = shared[int(v.text)]
                    elif kind == "inlineStr":
                        text = _texts(c)
                    elif v is None or v.text is None:
                        text = None
                    elif kind in ("str", "b", "e"):
                        text = v.text
                    elif c.get("s") is not None and int(c.get("s")) in dates:
                        text = (_EXCEL_EPOCH + dt.timedelta(days=float(v.text))).isoformat()
                    else:
                        text = _number_text(v.text)
                    cells[_col_index(ref) if ref else i] = text if text != "" else None
                last = int(r.get("r")) if r.get("r") else last + 1
                yield last, [cells.get(j) for j in range(max(cells, default=-1) + 1)]


def _header_name(h) -> str:
    key = re.sub(r"[^0-9a-z]+", "_", str(h or "").strip().lower()).strip("_")
    return _HEADER_NAMES.get(key, key)


_SCAN_SCHEMA = T.StructType(
    [
        T.StructField("workbook", T.StringType()),
        T.StructField("modified_at", T.TimestampType()),
        T.StructField("line", T.LongType()),
        T.StructField("error", T.StringType()),
    ]
    + [T.StructField(c, T.StringType()) for c in PLATE_SHEET_COLUMNS]
)
_BATCH_ROWS = 5000


def _scan_one(path: pa.Scalar, modified: pa.Scalar, content: bytes) -> list[pa.RecordBatch]:
    """The rows of one workbook after a line 0 for the file itself, which has the error if there is one."""

    def batch(lines: list[int], rows: list[dict], error: str | None = None) -> pa.RecordBatch:
        return pa.record_batch(
            [pa.array([path.as_py()] * len(lines), pa.string()), pa.array([modified.as_py()] * len(lines), modified.type),
             pa.array(lines, pa.int64()), pa.array([error] * len(lines), pa.string()),
             *[pa.array([row.get(c) for row in rows], pa.string()) for c in PLATE_SHEET_COLUMNS]],
            _SCAN_SCHEMA.names,
        )

    batches, lines, rows, header = [batch([0], [{}])], [], [], None
    try:
        for line, cells in read_first_sheet(content):
            if header is None:
                header = [_header_name(h) for h in cells]
                continue
            lines.append(line)
            rows.append(dict(zip(header, cells)))
            if len(rows) == _BATCH_ROWS:
                batches.append(batch(lines, rows))
                lines, rows = [], []
    except Exception as error:  # whatever is wrong with a file, it is reported and the others are read
        return [batch([0], [{}], f"{type(error).__name__}: {error}")]
    return [*batches, batch(lines, rows)]


def scan_workbooks(spark: SparkSession, root: str, pattern: str = "*.xlsx") -> DataFrame:
    """Every workbook under ``root``, damaged ones included: ``workbook``, ``modified_at``, ``line``,
    ``error`` and the plate-sheet columns.

    Line 0 stands for the file itself and has the error of a file that could not be read to its end;
    such a file has no other lines.  The others are the rows below the header, blank ones included.
    Files of no bytes at all are passed over, as by every Spark scan."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", pattern)
        .load(root)
        .where(~F.col("path").rlike(r"/(~|%7E)\$[^/]*$"))  # lock files of open workbooks
        .select(decoded_path(F.col("path")).alias("path"), "modificationTime", "content")
    )

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, modified, content in zip(*batch.columns):
                yield from _scan_one(path, modified, content.as_py())

    return files.mapInArrow(scan, _SCAN_SCHEMA)


def workbook_rows(scan: DataFrame) -> DataFrame:
    """The plate-sheet rows of all readable workbooks of ``scan_workbooks``.

    ``sample_row`` is a 64-bit hash of (workbook, line) so it is stable between
    runs; blank rows are kept here and dropped by the sample parser."""
    return scan.where("line > 0").select(
        F.xxhash64("workbook", "line").alias("sample_row"), "workbook", "modified_at", *PLATE_SHEET_COLUMNS
    )


def damaged_workbooks(scan: DataFrame) -> DataFrame:
    """The workbooks of ``scan_workbooks`` that could not be read, with the reason."""
    return scan.where("error is not null").select("workbook", "modified_at", "error")


def workbook_contents(scan: DataFrame) -> DataFrame:
    """One row per workbook of ``scan_workbooks``: whether it was readable, its number of non-blank rows
    and their tags in sheet order (both null for a damaged file)."""
    filled = F.coalesce(*PLATE_SHEET_COLUMNS).isNotNull()
    tags = F.array_sort(F.collect_list(F.when(F.col("tag").isNotNull(), F.struct("line", "tag"))))
    read = F.max("error").isNull()
    return scan.groupBy("workbook").agg(
        read.alias("readable"), F.when(read, F.count_if(filled)).cast("long").alias("n_samples"), F.when(read, tags["tag"]).alias("tags")
    )


def read_workbooks(spark: SparkSession, root: str, pattern: str = "*.xlsx") -> DataFrame:
    """The plate-sheet rows of every readable workbook under ``root``."""
    return workbook_rows(scan_workbooks(spark, root, pattern))
