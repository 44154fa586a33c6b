"""Delimited exports (TSV or CSV) of the colony master sheet.

Every column is read as text and bound by its header's name, file by file.  A quoted cell may hold
line breaks.  Files are still read in splits by many tasks: one pass finds for every split whether a
quoted cell is open at its end, both if one was open at its beginning and if none was.  Chained
along a file, these answers tell where every split's first record begins.  Only records that cross
a split are put together from their pieces afterwards."""

from __future__ import annotations

import csv
import io
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vivarium.sources.files import decoded_path
from vivarium.sources.tables import SHEET_COLUMNS


def column_name(header: str) -> str:
    """``GenotypingLibrary`` -> ``genotyping_library``, ``Notebook info`` -> ``notebook_info``."""
    s = re.sub(r"(?<=[a-z0-9])(?=[A-Z])", "_", header.strip())
    s = re.sub(r"[^0-9A-Za-z]+", "_", s).strip("_").lower()
    return {"plate_pos": "plate", "d_o_b": "dob", "d_o_d": "dod"}.get(s, s)


@dataclass
class Layout:
    """Where the records of an export's files begin.

    ``headers`` are the different header lines as column names; ``files`` gives each file's header (its
    place in ``headers``) and the number of lines above its first record.  ``inside`` lists the
    splits that begin within a quoted cell, with the split where that record began.  The driver holds
    one entry for each file and for each such split, as it does for the files of any scan."""

    headers: list[list[str]] = field(default_factory=list)
    files: dict[str, tuple[int, int]] = field(default_factory=dict)
    inside: dict[tuple[str, int], int] = field(default_factory=dict)

    def lacking(self, columns: Sequence[str]) -> dict[str, list[str]]:
        """The files that lack some of ``columns``, with those they lack."""
        missing = {file: [c for c in columns if c not in self.headers[h]] for file, (h, _) in self.files.items()}
        return {file: names for file, names in missing.items() if names}


def _open_after(line: str, inside: bool, sep: str, comment: str | None) -> bool:
    """Whether a quoted cell is open at the end of a line, given whether one was at its beginning."""
    opening, at = sep + '"', 0
    if not inside:
        if comment and line.startswith(comment):
            return False
        line = sep + line
        at = line.find(opening) + len(opening)
        if at < len(opening):
            return False
    while True:
        at = line.find('"', at)
        if at < 0:
            return True
        if line.startswith('""', at):
            at += 2
            continue
        at = line.find(opening, at) + len(opening)
        if at < len(opening):
            return False


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, int, pa.Array, np.ndarray]]:
    """Consecutive lines of one split, with their places in the scan; a long split comes in several runs."""
    for batch in batches:
        file, block = batch["file"].dictionary_encode(), batch["block"].to_numpy()
        code = file.indices.to_numpy()
        edges = np.flatnonzero((np.diff(code) != 0) | (np.diff(block) != 0)) + 1
        for a, b in zip([0, *edges], [*edges, len(batch)]):
            if a < b:
                yield file.dictionary[int(code[a])].as_py(), int(block[a]), batch["value"].slice(a, b - a), batch["at"].slice(a, b - a).to_numpy()


def _quoted(lines: pa.Array) -> np.ndarray:
    return np.flatnonzero(pc.match_substring(lines, '"').to_numpy(zero_copy_only=False))


class _Split:
    """What one pass over the lines of a split finds out."""

    def __init__(self, first: bool):
        self.heading = first  # still above the first record
        self.above, self.header = 0, None
        self.closed, self.open = False, True  # open at the end, if closed or open at the beginning
        self.border = False  # whether a record begins here if a cell was open at the beginning


def export_layout(spark: SparkSession, path: str, sep: str = "\t", comment: str | None = None, skip: int = 0) -> Layout:
    """Read all files under ``path`` once to find their headers and the borders of their records."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splits: dict[tuple[str, int], _Split] = {}
        for file, block, lines, _ in _runs(batches):
            split = splits.setdefault((file, block), _Split(block == 0))
            begin = 0
            while split.heading and begin < len(lines):  # a header's cells may hold line breaks too
                line = lines[begin].as_py()
                begin, split.above = begin + 1, split.above + 1
                blank = not line.strip("\r") or (comment and line.startswith(comment))
                if split.above > skip and not (blank and split.header is None):
                    split.header = line if split.header is None else f"{split.header}\n{line}"
                    split.heading = _open_after(split.header, False, sep, comment)
            for k in _quoted(lines.slice(begin)):
                line = lines[begin + int(k)].as_py()
                split.closed, split.open = (_open_after(line, inside, sep, comment) for inside in (split.closed, split.open))
                split.border |= not split.open
        rows = [(*key, s.closed, s.open, s.border, s.header, s.above) for key, s in splits.items()]
        types = [pa.string(), pa.int64(), pa.bool_(), pa.bool_(), pa.bool_(), pa.string(), pa.int64()]
        yield pa.record_batch([pa.array([r[k] for r in rows], t) for k, t in enumerate(types)], names)

    names = ["file", "block", "closed", "open", "border", "header", "above"]
    schema = "file string, block long, closed boolean, open boolean, border boolean, header string, above long"
    layout, last, inside, since = Layout(), None, False, 0
    for row in sorted(_read_lines(spark, path).mapInArrow(scan, schema).collect(), key=lambda r: (r["file"], r["block"])):
        if row["file"] != last:
            last, inside = row["file"], False
            if row["header"] is None:
                raise ValueError(f"no header line after {skip} skipped lines in {last}")
            line = row["header"].removeprefix("\ufeff").rstrip("\r")
            header = [column_name(name) for name in next(csv.reader(io.StringIO(line, newline=""), delimiter=sep))]
            if header not in layout.headers:
                layout.headers.append(header)
            layout.files[last] = layout.headers.index(header), row["above"]
        if inside:
            layout.inside[last, row["block"]] = since
        if not inside or row["border"]:
            since = row["block"]
        inside = row["open"] if inside else row["closed"]
    return layout


def _records(lines: DataFrame, layout: Layout, sep: str, comment: str | None) -> DataFrame:
    """The records of all files as text: ``file``, ``header`` (number of the file's header), ``at``
    (grows in the order of the scan) and ``record``."""
    shared = lines.sparkSession.sparkContext.broadcast(layout)
    names = ["file", "since", "block", "header", "at", "record"]
    types = [pa.string(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.string()]

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Whole records, and with ``since`` the pieces of those that cross a split."""
        layout, current, passed = shared.value, None, 0
        inside, since, held, held_at = False, None, [], 0

        def piece(until: int | None) -> pa.RecordBatch:
            file, block = current
            row = [file, until, block, layout.files[file][0], held_at, "\n".join(held)]
            return pa.record_batch([pa.array([v], t) for v, t in zip(row, types)], names)

        for file, block, lines, at in _runs(batches):
            if (file, block) != current:
                if held:
                    yield piece(since if since is not None else current[1])
                current, passed, held = (file, block), 0, []
                since = layout.inside.get(current)
                inside = since is not None
            if block == 0:
                above = min(max(layout.files[file][1] - passed, 0), len(lines))
                passed += len(lines)
                lines, at = lines.slice(above), at[above:]
            # Only lines with quotes can open or close a cell.
            before, k = np.zeros(len(lines), bool), 0
            for quoted in map(int, _quoted(lines)):
                before[k : quoted + 1] = inside
                inside, k = _open_after(lines[quoted].as_py(), inside, sep, comment), quoted + 1
            before[k:] = inside
            begin = np.flatnonzero(~before)
            first = int(begin[0]) if len(begin) else len(lines)
            if first:  # the rest of a record that began earlier
                held_at = held_at if held else int(at[0])
                held += lines.slice(0, first).to_pylist()
            if not len(begin):
                continue
            if held:
                yield piece(since)
                held = []
            since = None
            if inside:  # the last record goes on
                held, held_at = lines.slice(int(begin[-1])).to_pylist(), int(at[begin[-1]])
                lines, begin = lines.slice(0, int(begin[-1])), begin[:-1]
            bounds = pa.array(np.append(begin, len(lines)).astype(np.int32))
            text = pc.binary_join(pa.ListArray.from_arrays(bounds, lines), "\n") if len(begin) else pa.array([], pa.string())
            nothing, same = pa.nulls(len(begin), pa.int64()), pa.repeat(file, len(begin))
            header = pa.array(np.full(len(begin), layout.files[file][0], np.int32))
            yield pa.record_batch([same, nothing, nothing, header, pa.array(at[begin]), text], names)
        if held:
            yield piece(since if since is not None else current[1])

    found = lines.mapInArrow(assemble, "file string, since long, block long, header int, at long, record string")
    if not layout.inside:
        return found.select("file", "header", "at", "record")
    whole = found.where("since is null").select("file", "header", "at", "record")
    pieces = found.where("since is not null").groupBy("file", "since").agg(
        F.first("header").alias("header"), F.min_by("at", "block").alias("at"),
        F.array_sort(F.collect_list(F.struct("block", "record"))).alias("pieces"),
    )
    return whole.union(pieces.select("file", "header", "at", F.array_join("pieces.record", "\n").alias("record")))


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    lines = spark.read.option("lineSep", "\n").option("recursiveFileLookup", True).text(path)
    return lines.select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("at"),
    )


def read_delimited(
    spark: SparkSession,
    path: str,
    sep: str = "\t",
    comment: str | None = None,
    null_tokens: Sequence[str] = ("",),
    skip: int = 0,
    required: Sequence[str] = (),
    file_col: str | None = None,
) -> DataFrame:
    """Read headed delimited files as all-text columns named like the sheet.

    Each file's cells are bound by its own header, so the files may order their columns differently.
    Sheet columns that a file lacks are null; a file that lacks one of ``required`` is an error that
    names both.  ``skip`` drops that many leading lines of every file (a title block above the
    header, which has to lie in the file's first split).  Lines between records that are blank or
    begin with ``comment`` are left out.

    Cells that hold separators, quotes or line breaks are quoted, with quotes doubled; all text comes
    back as it was written.  Cells equal to one of ``null_tokens`` are null.  ``sheet_row`` is kept when
    the export has it, otherwise it is the row's order in the scan.  ``file_col`` names a column for
    the path of each row's file."""
    layout = export_layout(spark, path, sep, comment, skip)
    lacking = layout.lacking(required)
    if lacking:
        raise ValueError("columns missing: " + "; ".join(f"{file} lacks {', '.join(names)}" for file, names in sorted(lacking.items())))
    records = _records(_read_lines(spark, path), layout, sep, comment)
    records = records.withColumn("record", F.regexp_replace("record", r"\r\z", "")).where(F.col("record") != "")
    if comment:
        records = records.where(~F.col("record").startswith(comment))
    width = max(map(len, layout.headers), default=1)
    options = {"sep": sep, "escape": '"', "multiLine": "true"}
    cells = F.from_csv("record", ", ".join(f"_c{k} string" for k in range(width)), options)
    parsed = records.select("file", "header", "at", cells.alias("cells"))
    columns = []
    for name in dict.fromkeys(name for header in layout.headers for name in header):
        places = [header.index(name) if name in header else None for header in layout.headers]
        cell = F.coalesce(*[F.when(F.col("header") == h, F.col(f"cells._c{k}")) for h, k in enumerate(places) if k is not None])
        columns.append(F.when(~F.coalesce(cell, F.lit("")).isin("", *null_tokens), cell).alias(name))
    path_col = [decoded_path(F.col("file")).alias(file_col)] if file_col else []
    df = parsed.select("at", *columns, *path_col)
    df = df.withColumn("sheet_row", F.col("sheet_row" if "sheet_row" in df.columns else "at").cast("bigint")).drop("at")
    df = df.withColumns({c: F.lit(None).cast("string") for c in SHEET_COLUMNS if c not in df.columns})
    return df.select("sheet_row", *SHEET_COLUMNS, *[c for c in df.columns if c not in SHEET_COLUMNS and c != "sheet_row"])
