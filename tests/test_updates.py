"""Status and cage edits: merge laws and ordering."""

import datetime as dt

from helpers import sheet
from vivarium.operators import updates
from vivarium.sources.tables import STATUS_UPDATE_SCHEMA


def edits(spark, rows):
    return spark.createDataFrame(rows, STATUS_UPDATE_SCHEMA)


T = dt.datetime(2025, 6, 1, 12, 0)


def h(n):
    return T + dt.timedelta(hours=n)


# Made-up edits: a re-delivery, a late arrival, a cleared status and an unknown animal.
EDITS = [
    (1, "t10", "C9", None, h(0), h(0), "sheet"),
    (2, "10", None, "hold", h(1), h(30), "tablet"),
    (2, "10", None, "hold", h(1), h(30), "tablet"),
    (3, " 10 ", None, "breeder", h(2), h(2), "bulk"),
    (4, "11", None, "", h(3), h(3), "sheet"),
    (5, "none", "C1", None, h(4), h(4), "sheet"),
    (6, "99", None, "dispensible", h(5), h(5), "sheet"),
]


def colony(spark):
    return sheet(spark, [{"tag": "10", "cage": "C1", "dod": "old"}, {"tag": "11", "cage": "C2", "dod": "x"},
                         {"tag": "12", "cage": "C3"}])


def test_merge(spark):
    got = {r.sheet_row: r for r in updates.merge_updates(colony(spark), edits(spark, EDITS)).collect()}
    assert (got[0].dod, got[0].cage, got[0].n_updates, got[0].last_recorded_at) == ("breeder", "C9", 3, h(2))
    assert (got[1].dod, got[1].cage, got[1].n_updates) == (None, "C2", 1)
    assert (got[2].dod, got[2].cage, got[2].n_updates, got[2].last_recorded_at) == (None, "C3", 0, None)


def test_merge_is_idempotent(spark):
    once = updates.merge_updates(colony(spark), edits(spark, EDITS))
    twice = updates.merge_updates(once.select("sheet_row", *[c for c in colony(spark).columns if c != "sheet_row"]),
                                  edits(spark, EDITS))
    cols = ["sheet_row", "tag", "cage", "dod"]
    assert sorted(map(tuple, once.select(cols).collect())) == sorted(map(tuple, twice.select(cols).collect()))


def test_quarantine(spark):
    got = sorted(r.update_id for r in updates.unmatched_updates(colony(spark), edits(spark, EDITS)).collect())
    assert got == [5, 6]


def test_history_sequence(spark):
    got = [(r.update_id, r.seq) for r in updates.status_history(edits(spark, EDITS)).where("tag_clean = '10'").orderBy("seq").collect()]
    assert got == [(1, 1), (2, 2), (3, 3)]


def test_lateness(spark):
    got = {r.source: (r.n_updates, r.n_late, r.max_delay_seconds, r.n_redelivered)
           for r in updates.update_lateness(edits(spark, EDITS)).collect()}
    assert got["tablet"] == (1, 1, 29 * 3600.0, 1)
    assert got["sheet"][0] == 4 and got["sheet"][3] == 0


def test_cage_moves(spark):
    # Made-up cage edits: a re-delivered move, a repeat of the current cage,
    # edits arriving out of order, an animal not on the sheet and a null tag.
    rows = [
        (10, "t10", "C5", None, h(3), h(3), "sheet"),
        (11, "10", "C5", None, h(4), h(9), "tablet"),
        (12, "10", "C7", None, h(5), h(5), "sheet"),
        (12, "10", "C7", None, h(5), h(6), "sheet"),
        (13, "10", None, "hold", h(6), h(6), "sheet"),
        (14, " 10", "C1", None, h(1), h(20), "bulk"),
        (15, "11", "C2", None, h(2), h(2), "sheet"),
        (16, "77", "C4", None, h(2), h(2), "sheet"),
        (17, None, "C8", None, h(2), h(2), "sheet"),
    ]
    got = sorted(
        (r.tag_clean, r.seq, r.from_cage, r.to_cage, r.update_id)
        for r in updates.cage_moves(colony(spark), edits(spark, rows)).collect()
    )
    assert got == [
        ("10", 2, "C1", "C5", 10),
        ("10", 4, "C5", "C7", 12),
        ("77", 1, None, "C4", 16),
    ]


def test_cage_moves_match_a_lag_over_one_hot_animal(spark):
    # Made up for the test: one animal carries most edits, cycling over cages.
    rows = [(i, "500", f"C{(i * 7) % 5}", None, h(i % 97) + dt.timedelta(seconds=i), h(200), "sheet")
            for i in range(1, 400)]
    rows += [(1000 + i, str(600 + i), "C0", None, h(i), h(i), "sheet") for i in range(20)]
    moves = updates.cage_moves(sheet(spark, [{"tag": "500", "cage": "C0"}]), edits(spark, rows)).collect()
    hot = sorted((r for r in rows if r[1] == "500"), key=lambda r: (r[4], r[0]))
    want, prev = [], "C0"
    for n, r in enumerate(hot, start=1):
        if r[2] != prev:
            want.append((n, prev, r[2], r[0]))
        prev = r[2]
    assert sorted((r.seq, r.from_cage, r.to_cage, r.update_id) for r in moves if r.tag_clean == "500") == want
    assert sum(1 for r in moves if r.tag_clean != "500") == 20
