"""The seven-row colony worked by hand, and laws of the cleaned tables."""

import pytest
from pyspark.sql import functions as F

from helpers import sheet
from vivarium.operators import colony, reports

# Made-up rows: seven animals covering dispensable, transferred, dead and header cases.
SEVEN = [
    {"tag": "101", "cage": "NRB1", "sex": "F", "dod": " Dispensible "},
    {"tag": "t102", "cage": "NRB1", "sex": "F"},
    {"tag": "103", "cage": "NRB1", "sex": "F", "dod": "transferred"},
    {"tag": "104", "cage": "NRB1", "sex": "F", "dod": "2021-03-04"},
    {"tag": "105", "cage": "HAT2", "sex": "M", "dod": "disp-old"},
    {"dod": "not disp"},
    {"tag": "107", "cage": "AA3", "sex": "f", "dod": "fd"},
]


@pytest.fixture
def seven(spark):
    return sheet(spark, SEVEN)


def test_living_colony_keeps_transfers_and_drops_dead(seven):
    living = colony.living_colony(seven)
    assert sorted(r.sheet_row for r in living.collect()) == [0, 1, 2, 4, 6]
    nrb1 = {(r.cage_size, r.disp_count, round(r.disp_percent, 6)) for r in living.where("cage = 'NRB1'").collect()}
    assert nrb1 == {(3, 1, round(1 / 3, 6))}


def test_consolidation_order(seven):
    rep = reports.cage_consolidation(colony.living_colony(seven))
    assert [r.cage for r in rep.orderBy("report_order").collect()] == ["HAT2", "NRB1", "AA3"]
    nrb1 = rep.where("cage = 'NRB1'").first()
    assert nrb1.tags == ["101", "t102", "103"]
    assert nrb1.statuses == ["dispensible", "-", "transferred"]
    assert nrb1.sexes == ["F"]
    assert nrb1.disp_count == 1.0


def test_import_defaults(seven):
    imp = colony.import_colony(seven)
    rows = {r.sheet_row: r for r in imp.collect()}
    assert sorted(rows) == [0, 1, 3, 4, 5, 6]
    assert rows[0].cage_size == 4 and rows[0].disp_percent == 0.25
    assert rows[5].cage == "not included yet" and rows[5].sex == "temp" and rows[5].lineage == "NA"


def test_female_consolidation(spark):
    # Made-up cage of four living females, one dispensable.
    rows = [{"tag": str(i), "cage": "C1", "sex": "F", "dod": "dispensible" if i == 0 else None} for i in range(4)]
    out = {(r.cage, r.status): r for r in reports.female_consolidation(colony.living_colony(sheet(spark, rows))).collect()}
    assert out[("C1", "dispensible")].grp_size == 1
    assert out[("C1", "-")].grp_size == 3
    assert out[("C1", "-")].cage_size == 4 and out[("C1", "-")].disp_percent == 0.25
    assert out[("C1", "-")].tags == ["1", "2", "3"]


def test_colony_stats_alert(spark):
    rows = [{"tag": str(i), "cage": f"C{i}"} for i in range(199)] + [{"tag": "x1"}, {"tag": "x2"}]
    r = colony.colony_stats(sheet(spark, rows)).first()
    assert (r.n_mice, r.n_cages, r.alert) == (201, 200, True)


def test_cage_metric_laws(spark, data_root):
    from vivarium.sources import tables

    living = colony.living_colony(tables.colony_sheet(spark, f"{data_root}/odd"))
    bad = living.where(
        (F.col("disp_count") < 0) | (F.col("disp_count") > F.col("cage_size"))
        | (F.col("disp_percent") < 0) | (F.col("disp_percent") > 1)
    ).count()
    assert bad == 0
    per_cage = living.groupBy("cage").agg(F.count("*").alias("n"), F.countDistinct("cage_size").alias("k"),
                                          F.max("cage_size").alias("s"))
    assert per_cage.where((F.col("k") != 1) | (F.col("n") != F.col("s"))).count() == 0


def test_repartitioning_changes_nothing(spark, data_root):
    from compare import normalize
    from vivarium.sources import tables

    raw = tables.colony_sheet(spark, f"{data_root}/sf0.001")
    a = reports.cage_consolidation(colony.living_colony(raw)).collect()
    b = reports.cage_consolidation(colony.living_colony(raw.repartition(7, "tag"))).collect()
    assert normalize(a) == normalize(b)
