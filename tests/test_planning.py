"""Merge plan, matings, note links and cage occupancy on small tables made up for the tests."""

import datetime as dt

from helpers import sheet
from vivarium.operators import colony, history, reports, updates
from vivarium.sources.tables import STATUS_UPDATE_SCHEMA


def found(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def test_female_merge_plan(spark):
    leaves = {"sex": "F", "dod": "Disp-old"}
    rows = sheet(spark, [
        {"tag": "1", "cage": "C2", "sex": "F", "lineage": "L"}, {"tag": "2", "cage": "C2", **leaves},
        {"tag": "t1", "cage": "C2", "sex": "F", "lineage": "L"},  # entered twice
        *[{"cage": "C1", "sex": "F", "lineage": "L"} for _ in range(5)], {"cage": "C1", **leaves},
        {"tag": "9", "cage": "C1", "sex": "F"}, {"tag": "8", "cage": "C1", "sex": "F", "dod": "f.d."},
        {"tag": "3", "cage": "C3", "sex": "M"}, {"tag": "4", "cage": "C3", "sex": "F"}, {"cage": "C3", **leaves},
        {"tag": "5", "cage": "C4", "sex": "F"}, {"tag": "6", "cage": "C5", **leaves},
        {"tag": "7", "cage": "C6"}, {"cage": "C6", **leaves},
    ])
    plan = reports.female_merge_plan(colony.living_colony(rows))
    assert found(plan, "lineage", "new_cage_no", "sheet_row", "cage") == [
        ("-", 1, 9, "C1"), ("L", 1, 3, "C1"), ("L", 1, 4, "C1"), ("L", 1, 5, "C1"), ("L", 1, 6, "C1"), ("L", 1, 7, "C1"),
        ("L", 2, 0, "C2"),
    ]
    assert found(reports.merge_plan_counts(plan), "lineage", "present_cages", "new_cages") == [("-", 1, 1), ("L", 2, 2)]


def test_note_links(spark):
    live = sheet(spark, [
        {"tag": "1", "notes": "bred with t12 and T7-2, cut9, t1"}, {"tag": "t1", "notes": "bred with t12 and T7-2, cut9, t1"},
        {"tag": "1", "notes": "again t12, ét5, 3t4, t 6, t007"}, {"tag": "12", "notes": "(t1)"}, {"notes": "t12"}, {"tag": "7"},
    ])
    got = found(history.note_links(history.live_archive_union(live, live)), "tag_clean", "mentioned", "n_notes", "on_sheet", "mutual")
    assert got == [("1", "007", 1, False, False), ("1", "12", 2, True, True), ("1", "7", 1, True, False), ("12", "1", 1, True, True)]


def test_cage_occupancy_history(spark):
    def at(day, hour=12):
        return dt.datetime.fromisoformat(day).replace(hour=hour, tzinfo=dt.timezone.utc)

    rows = sheet(spark, [
        {"tag": "1", "cage": "A", "dob": "2024-01-31"}, {"tag": "t1", "cage": "A", "dob": "2024-03-02"},
        {"cage": "A", "dob": "2024-02-10", "dod": "2024-04-30"}, {"cage": "A", "dob": "2024-04-01"},
        {"tag": "2", "cage": "B", "dob": "2024-01-05"}, {"tag": "3", "cage": "B", "dob": "2024-01-05", "dod": "f.d."},
        {"tag": "4", "cage": "B"}, {"tag": "5", "dob": "2024-02-01"},
    ])
    edits = spark.createDataFrame([
        (1, "1", "C", None, at("2024-03-05"), at("2024-03-05"), "x"), (2, "1", "D", None, at("2024-03-31", 23), at("2024-04-09"), "x"),
        (2, "1", "D", None, at("2024-03-31", 23), at("2024-04-10"), "x"), (3, "1", "", None, at("2024-05-01", 0), at("2024-05-01"), "x"),
        (4, "2", None, "f.d.", at("2024-03-31"), at("2024-03-31"), "x"), (5, "5", "E", None, at("2024-05-31"), at("2024-05-31"), "x"),
    ], STATUS_UPDATE_SCHEMA)
    occupancy = updates.cage_occupancy_history(rows, edits, "2024-01-31", "2024-05-31")
    got = [(c, f"{m:%m}", n, t) for c, m, n, t in found(occupancy, "cage", "month_end", "n_animals", "tags")]
    assert sorted(got) == [
        ("A", "01", 1, ["1"]), ("A", "02", 2, ["1"]), ("A", "03", 1, []), ("A", "04", 1, []), ("A", "05", 1, []),
        ("B", "01", 1, ["2"]), ("B", "02", 1, ["2"]), ("D", "03", 1, ["1"]), ("D", "04", 1, ["1"]), ("E", "05", 1, ["5"]),
    ]
    assert {m.month: n for m, n in found(updates.occupied_cages(occupancy), "month_end", "n_cages")} == {1: 2, 2: 2, 3: 2, 4: 2, 5: 2}
