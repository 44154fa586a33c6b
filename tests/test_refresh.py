"""The regular sheet run and the reports on the colony's history, on rows worked out by hand.

All animals are made up for the tests."""

import datetime as dt

import pytest

from helpers import sheet
from vivarium.operators import colony, history, reports, updates
from vivarium.plans import queries
from vivarium.sources import tables

RUN = dt.date(2026, 12, 1)


def samples(spark, *rows):
    data = [
        (k, "plates/T1.xlsx", dt.datetime(2026, 1, k), "T1", "A", str(k), tag, *[None] * 3, cage, *[None] * 6, dod, None)
        for k, (tag, cage, dod) in enumerate(rows, 1)
    ]
    return spark.createDataFrame(data, tables.PLATE_SHEET_SCHEMA)


def edits(spark, *rows):
    data = [(k, tag, cage, dod, dt.datetime(2026, 2, k), dt.datetime(2026, 2, k), "sheet") for k, (tag, cage, dod) in enumerate(rows, 1)]
    return spark.createDataFrame(data, tables.STATUS_UPDATE_SCHEMA)


def wells(spark):
    return spark.createDataFrame([(k, "ABCDEFGH"[k % 8], f"{k // 8 + 1:02d}") for k in range(96)], tables.WELL_SCHEMA)


def test_cage_conflicts(spark):
    six = [{"tag": str(k), "cage": "full", "sex": "F"} for k in range(5)] + [{"cage": "full", "sex": " f "}]
    pair = [{"tag": "10", "cage": "pair", "sex": "M"}, {"tag": "11", "cage": "pair", "sex": "F"}]
    mates = [{"tag": "12", "cage": "mates", "sex": "M", "dod": "breeder"}, {"tag": "13", "cage": "mates", "sex": "F"}]
    calm = [{"tag": "14", "cage": "calm", "sex": "M"}] * 7 + [{"cage": "== HAT room =="}]
    gone = [{"tag": "15", "cage": "gone", "sex": "M"}, {"tag": "16", "cage": "gone", "sex": "F", "dod": "2026-01-01"}]
    rows = [row | {"sheet_row": k} for k, row in enumerate(six + pair + mates + calm + gone)]
    merged = updates.merge_updates(sheet(spark, rows), edits(spark, ("14", "pair", None), ("4", None, "disp")))
    found = reports.cage_conflicts(history.sheet_validation(colony.parsed_sheet(merged))).collect()
    assert sorted(map(tuple, found)) == [
        ("full", 6, 6, 0, True, False, ["0", "1", "2", "3", "4"]), ("pair", 3, 1, 2, False, True, ["10", "11", "14"]),
    ]


def parsed(spark, live, archive=()):
    return colony.with_genotype(history.parsed_history(sheet(spark, live), sheet(spark, list(archive))))


def test_survival_of_a_lineage(spark):
    # Four animals of one lineage: dead at one week, dead at two, alive at three, dead at three.
    born = {"dob": "2026-12-10", "lineage": "PB3"}
    live = [{"tag": "1", "dod": "2026-12-17"} | born, {"tag": "2", "dod": "12/24/2026"} | born, {"tag": "3"} | born, {"tag": "4", "dod": "2026-12-31"} | born]
    left_out = [{"tag": "5", "dod": "transferred"} | born, {"tag": "6", "dod": "2026-12-01"} | born, {"tag": "7", "dod": "fd"} | born | {"lineage": None}]
    rows = history.lineage_survival(parsed(spark, live + left_out, [{"tag": "1"} | born])).orderBy("age_weeks").collect()
    assert [(r.lineage_canonical, r.age_weeks, r.n_at_risk, r.n_died) for r in rows] == [("1702PB#3", 1, 4, 1), ("1702PB#3", 2, 3, 1), ("1702PB#3", 3, 2, 1)]
    assert [r.survival for r in rows] == pytest.approx([0.75, 0.5, 0.25])


def test_transmission_to_offspring(spark):
    rows = [
        {"tag": "1", "genotype": "4e,4i,4s,0x"}, {"tag": "2", "genotype": "het,-"}, {"tag": "3", "genotype": "1e,1i,1s,0x", "father": "t1", "mother": "2"},
        {"tag": "3", "genotype": "9e,9i,9s,0x", "father": "1", "mother": "2"}, {"genotype": "2e,2i,3s,0x", "father": "1", "mother": "2/8"},
        {"tag": "5", "father": "1"}, {"tag": "6", "genotype": "1e,0i,0s,0x", "father": "1", "mother": "1"},
    ]
    got = history.breeder_transmission(parsed(spark, rows)).collect()
    assert sorted(map(tuple, got)) == [("1", 12.0, 3, pytest.approx(11 / 3), 7.0), ("2", None, 1, 3.0, 3.0)]
