"""Audits, imports and searches on small sheets made up for the tests."""

import datetime as dt

from helpers import sheet
from vivarium.operators import colony, history, reports
from vivarium.sources.tables import PLATE_SHEET_SCHEMA


def found(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def test_import_options(spark):
    rows = sheet(spark, [
        {"tag": "1", "cage": "Hat12"}, {"tag": "2", "cage": "Hat12", "dod": "transfer to site_b"},
        {"tag": "3", "cage": "Hat12", "dod": "f.d."}, {"tag": "4", "cage": "AA7"}, {"cage": "== HAT room =="},
        {"tag": "5"}, {}, {"tag": "6", "cage": "NRB1", "dod": "f\nd\nhere"},
    ])
    assert found(colony.import_colony(rows), "sheet_row", "cage_size") == [(0, 3), (2, 3), (3, 1), (4, 1), (5, 1), (7, 1)]
    assert found(colony.import_colony(rows, drop_dead=True, cages_only=True), "sheet_row", "cage_size") == [(0, 2), (4, 1)]


def test_availability_by_status(spark):
    rows = sheet(spark, [
        {"tag": "1", "cage": "C1", "sex": "M", "lineage": "L", "dob": "2022-01-01"},
        {"tag": "2", "cage": "C2", "sex": "M", "lineage": "L", "dob": "2022-03-01"},
        {"cage": "C2", "sex": "M", "lineage": "L", "dob": "2022-02-01"},
        {"tag": "3", "cage": "C3", "sex": "F", "lineage": "L", "dob": "2022-01-01", "dod": "Disp-old"},
        {"tag": "4", "cage": "C3", "sex": "F", "lineage": "L", "dob": "2021-06-01"},
        {"tag": "5", "cage": "C3", "sex": "F", "lineage": "L", "dob": "2022-01-01", "dod": "breeder"},
        {"tag": "6", "cage": "C3", "sex": "F", "dob": "2022-01-01"},
    ])
    got = {r.sex: r for r in reports.availability_by_status(colony.living_colony(rows)).collect()}
    assert set(got) == {"F", "M"}
    assert (got["M"].cages, got["M"].tags, got["M"].n_tags, got["M"].dispensable) == (["C2", "C1"], ["2", None, "1"], 2, False)
    assert (got["M"].first_dob, got["M"].last_dob) == (dt.date(2022, 1, 1), dt.date(2022, 3, 1))
    assert (got["F"].tags, got["F"].dispensable) == (["3"], True)


def test_search_cells(spark):
    rows = sheet(spark, [{"tag": "1", "notes": "in the FREEZER", "dod": "Sperm frozen"}, {"tag": "2"}, {"name": "Tube"}])
    assert found(history.search_cells(rows, "sperm|freezer|tube"), "sheet_row", "matched_columns") == [(0, ["dod", "notes"]), (2, ["name"])]
    assert found(history.search_cells(rows, "Tube|Sperm", ["dod", "name"], ignore_case=False), "sheet_row") == [(0,), (2,)]
    assert found(history.search_cells(rows, "x", ["dod"], nulls_match=True), "sheet_row") == [(1,), (2,)]


def test_archive_rollover_and_rerun(spark):
    dead = {"tag": "1", "cage": "C1", "dod": "2021-02-03"}
    live = sheet(spark, [dead, {"tag": "2"}, {}, dead, {"tag": "3", "dod": "transferred-site_a"}, {"tag": "4", "dod": "mia."}])
    archive = sheet(spark, [{"tag": "4", "dod": "mia."}, {"tag": "4", "dod": "mia."}])
    once = history.archive_rollover(live, archive)
    assert found(once, "sheet", "from_sheet", "sheet_row") == [
        ("archive", "archive", 0), ("archive", "archive", 1), ("archive", "live", 0), ("archive", "live", 4),
        ("live", "live", 1), ("live", "live", 2),
    ]
    cells = live.columns
    again = history.archive_rollover(once.where("sheet = 'live'").select(cells), once.where("sheet = 'archive'").select(cells))
    assert found(again, "sheet", *cells) == found(once, "sheet", *cells)


def test_parentage_audit(spark):
    live = sheet(spark, [
        {"tag": "t1", "father": "2", "mother": "3/4", "dob": "2022-01-01"}, {"tag": "1", "father": "2", "dob": "2022-01-05"},
        {"tag": "3", "sex": " M", "dob": "2021-01-01"}, {"tag": "5", "father": "2", "mother": "unknown"},
    ])
    archive = sheet(spark, [{"tag": "2", "sex": "M", "dob": "2022-01-05"}])
    got = found(history.parentage_audit(history.parsed_history(live, archive)), "tag", "role", "parent", "no_record", "wrong_sex", "born_late")
    assert got == [
        ("1", "father", "2", False, False, True), ("1", "mother", "3", False, True, False), ("1", "mother", "4", True, False, False),
    ]


def test_contiguity_of_tags_of_any_length(spark):
    big = 10**40
    cages = {
        "one long tag": ([7 * big], True), "carry": ([big - 1, big, big + 1], True), "gap": ([big, big + 2], False),
        "long and short": ([big, 1], False), "same end": ([big + 5, 2 * big + 6], False), "at 18 digits": ([10**18 - 1, 10**18], True),
        "up": ([3, 4, 5], True), "down": ([4, 3], False), "twice": ([3, 3], False), "from zero": (["000", "01"], True),
    }
    rows = [(cage, k, str(tag)) for cage, (tags, _) in cages.items() for k, tag in enumerate(tags)]
    got = reports.cage_tag_contiguity(spark.createDataFrame(rows, "cage string, sheet_row long, tag_clean string")).collect()
    assert {r.cage: (r.n_tags, r.contiguous) for r in got} == {cage: (len(tags), want) for cage, (tags, want) in cages.items()}
