"""Jobs and file sources: round trips, dated outputs and reruns."""

import datetime as dt
import glob
import os
import zipfile

import pytest

from pyspark.sql import functions as F

from compare import normalize
from vivarium.operators import colony, history
from vivarium.plans import jobs, queries
from vivarium.sources import delimited, files, tables, workbooks, writers

RUN = dt.date(2026, 12, 1)


def read_tsv(spark, path):
    return spark.read.option("header", True).option("sep", "\t").csv(path)


def test_consolidation_job_rerun_replaces(spark, data_root, scratch):
    d = f"{data_root}/sf0.001"
    first = jobs.cage_consolidation_job(spark, scratch, RUN, data_dir=d)
    jobs.cage_consolidation_job(spark, scratch, RUN, data_dir=d)
    assert os.path.basename(first["AllCages"]) == "261201-AllCages.tsv"
    n = read_tsv(spark, first["AllCages"]).count()
    assert n == queries.cage_consolidation_report(spark, d).count()
    assert first["living"]["n_mice"] < first["before"]["n_mice"]


def test_colony_import_from_tsv_export(spark, data_root, scratch):
    sheet = tables.colony_sheet(spark, f"{data_root}/odd")
    export = f"{scratch}/export"
    headers = {"genotyping_library": "GenotypingLibrary", "notebook_info": "Notebook info", "tag": "Tag", "dob": "DOB"}
    sheet.select(*[F.col(c).alias(headers.get(c, c)) for c in sheet.columns]).write.option("header", True) \
        .option("sep", "\t").option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(export)
    back = delimited.read_delimited(spark, export)
    assert normalize(back.collect()) == normalize(sheet.collect())
    out = jobs.colony_import_job(spark, export, scratch, RUN)
    got = spark.read.parquet(out["colony"])
    want = colony.import_colony(sheet)
    assert normalize(got.select(*want.columns).collect()) == normalize(want.collect())
    assert out["read"]["n_mice"] == sheet.count()


def _xlsx(path, rows):
    """A minimal workbook: shared strings for text, numbers inline, one date-styled cell."""
    strings, index = [], {}

    def sid(s):
        if s not in index:
            index[s] = len(strings)
            strings.append(s)
        return index[s]

    xml_rows = []
    for r, cells in enumerate(rows, start=1):
        out = []
        for c, v in enumerate(cells):
            ref = f"{chr(65 + c)}{r}"
            if v is None:
                continue
            if isinstance(v, dt.date):
                serial = (v - dt.date(1899, 12, 30)).days
                out.append(f'<c r="{ref}" s="1"><v>{serial}</v></c>')
            elif isinstance(v, (int, float)):
                out.append(f'<c r="{ref}"><v>{v}</v></c>')
            else:
                out.append(f'<c r="{ref}" t="s"><v>{sid(v)}</v></c>')
        xml_rows.append(f'<row r="{r}">{"".join(out)}</row>')
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("[Content_Types].xml", '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types"/>')
        z.writestr("xl/workbook.xml", f'<workbook {ns} {rel}><sheets><sheet name="S" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Type="worksheet" Target="worksheets/sheet1.xml"/></Relationships>')
        z.writestr("xl/styles.xml", f'<styleSheet {ns}><cellXfs count="2"><xf numFmtId="0"/><xf numFmtId="14"/></cellXfs></styleSheet>')
        z.writestr("xl/sharedStrings.xml",
                   f'<sst {ns}>' + "".join(f"<si><t>{s}</t></si>" for s in strings) + "</sst>")
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet {ns}><sheetData>{"".join(xml_rows)}</sheetData></worksheet>')


def test_damaged_workbooks_are_listed_and_the_others_read(spark, data_root, scratch):
    folder = f"{scratch}/plates"
    os.makedirs(folder)
    # Made-up plates: one good, the others damaged in different ways.
    head = ["Plate", "Row", "Column", "Tag"]
    _xlsx(f"{folder}/good.xlsx", [head, *[["T7", "A", k, k] for k in range(1, 13)]])
    with open(f"{folder}/good.xlsx", "rb") as file:
        data = file.read()
    for name, content in {"cut": data[: len(data) // 2], "text": b"Plate,Row"}.items():
        with open(f"{folder}/{name}.xlsx", "wb") as file:
            file.write(content)
    _xlsx(f"{folder}/broken.xlsx", [head, ["T8", "A", 1, "</t>"]])
    _xlsx(f"{folder}/nothing.xlsx", [])
    scan = workbooks.scan_workbooks(spark, folder)
    contents = {os.path.basename(r.workbook): tuple(r)[1:] for r in workbooks.workbook_contents(scan).collect()}
    damaged = dict.fromkeys(["cut.xlsx", "text.xlsx", "broken.xlsx"], (False, None, None))
    assert contents == damaged | {"good.xlsx": (True, 12, [str(k) for k in range(1, 13)]), "nothing.xlsx": (True, 0, [])}
    out = jobs.plate_job(spark, f"{scratch}/out", RUN, data_dir=f"{data_root}/sf0.001", workbook_dir=folder)
    assert read_tsv(spark, out["SampleList"]).count() == 96
    assert sorted(os.path.basename(r.workbook) for r in read_tsv(spark, out["Damaged"]).collect()) == sorted(damaged)


def test_column_sets(spark, data_root, scratch):
    sheet = colony.parsed_sheet(tables.colony_sheet(spark, f"{data_root}/sf0.001"))
    for name, columns in colony.COLUMN_SETS.items():
        assert colony.select_columns(sheet, name).columns == columns
    export = f"{scratch}/export"
    os.makedirs(export)
    with open(f"{export}/a.tsv", "w") as file:
        file.write("Tag\tCage\tNotes\n1\tNRB1\t\"two\nlines\"\n")
    out = jobs.colony_import_job(spark, export, scratch, RUN, columns="everyday")
    assert spark.read.parquet(out["colony"]).columns == colony.COLUMN_SETS["everyday"]
    with pytest.raises(ValueError, match="a.tsv lacks ear"):
        jobs.colony_import_job(spark, export, scratch, RUN, required=["tag", "ear"])


def test_file_listing(spark, scratch):
    with open(f"{scratch}/a.tsv", "w") as fh:
        fh.write("x")
    got = files.file_listing(spark, scratch, "*.tsv").collect()
    assert len(got) == 1 and got[0].path.endswith("/a.tsv") and got[0].modified_at is not None


def test_render_text(spark):
    df = spark.createDataFrame([(["a", None], 1.5)], "l array<string>, d double")
    assert tuple(writers.render_text(df).first()) == ("a, nan", "1.5")


def test_births_pivot(spark):
    long = spark.createDataFrame(
        [("PB#5", "F", dt.date(2021, 9, 30), 2), ("PB#5", "F", dt.date(2021, 8, 31), 1), ("PB#5", "M", dt.date(2021, 9, 30), 4)],
        "lineage string, sex string, period_end date, n_births long")
    wide = {(r.lineage, r.sex): r.asDict() for r in writers.pivot_periods(long, ["lineage", "sex"]).collect()}
    assert wide[("PB#5", "F")]["Total"] == 3 and wide[("PB#5", "M")]["2021-08-31"] == "-"


def test_archive_rollover_writes_both_sheets(spark, data_root, scratch):
    d = f"{data_root}/sf0.001"
    jobs.archive_rollover_job(spark, d, scratch, RUN)
    out = jobs.archive_rollover_job(spark, d, scratch, RUN)  # a repeated run gives the same sheets
    before = tables.colony_sheet(spark, d).count(), tables.colony_archive(spark, d).count()
    live, archive = spark.read.parquet(out["live"]), spark.read.parquet(out["archive"])
    assert out["moved"] > 0 and archive.count() == before[1] + out["moved"]
    assert live.count() == before[0] - out["moved"] - out["dropped"]
    assert archive.select("sheet_row").distinct().count() == archive.count()
    again = history.archive_rollover(live, archive)
    assert again.where("sheet != from_sheet").count() == 0 and again.count() == live.count() + archive.count()
