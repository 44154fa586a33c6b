"""History operators against brute force on small made-up sheets."""

import datetime as dt
import random

from pyspark.sql import functions as F

from helpers import sheet
from vivarium.operators import colony, history
from vivarium.sources import tables


def test_pedigree_brute_force(spark):
    rnd = random.Random(11)
    rows = []
    for i in range(300):
        father = str(rnd.randrange(300)) if rnd.random() < 0.8 else None
        mother = "/".join(f"t{rnd.randrange(300)}" for _ in range(rnd.choice([1, 2]))) if rnd.random() < 0.8 else None
        rows.append({"tag": str(i), "father": father, "mother": mother})
    live = sheet(spark, rows[:200])
    archive = sheet(spark, rows[200:])
    got = {(r.tag, r.ancestor): r.generation for r in history.pedigree(history.parsed_history(live, archive)).collect()}
    parents = {}
    for r in rows:
        ps = set()
        for cell in (r["father"], r["mother"]):
            for piece in (cell or "").split("/") if cell else []:
                digits = "".join(ch for ch in piece.strip() if ch.isdigit())
                if digits:
                    ps.add(digits)
        parents.setdefault(r["tag"], set()).update(ps)
    want = {}
    for t in parents:
        frontier = {t}
        for g in (1, 2, 3):
            frontier = {p for x in frontier for p in parents.get(x, ())}
            for a in frontier:
                want.setdefault((t, a), g)
    assert got == want


def test_monthly_census_brute_force(spark, data_root):
    live = tables.colony_sheet(spark, f"{data_root}/sf0.001")
    archive = tables.colony_archive(spark, f"{data_root}/sf0.001")
    hist = history.parsed_history(live, archive)
    got = {r.month_end: (r.n_born, r.n_died, r.n_alive) for r in history.monthly_census(hist).collect()}
    rows = hist.where(F.col("dob_clean").isNotNull() & ~(F.col("dead") & F.col("parsed_dod").isNull())) \
               .select("dob_clean", "parsed_dod").collect()
    assert len(got) == 96
    for m, (born, died, alive) in got.items():
        first = m.replace(day=1)
        assert born == sum(first <= r.dob_clean <= m for r in rows)
        assert died == sum(r.parsed_dod is not None and first <= r.parsed_dod <= m for r in rows)
        assert alive == sum(r.dob_clean <= m and (r.parsed_dod is None or r.parsed_dod > m) for r in rows)


def test_litter_counts_tag_once_live_first(spark):
    # Made-up litter: the same pup on the live and archive sheets counts once.
    live = sheet(spark, [
        {"tag": "1", "mother": "9", "father": "8", "dob": "2024-01-01", "sex": "F"},
        {"tag": "t2", "mother": "9 ", "father": "7", "dob": "2024-01-01", "sex": " m"},
        {"mother": "9", "dob": "2024-01-01", "sex": "F"},
    ])
    archive = sheet(spark, [{"tag": "2", "mother": "9", "dob": "2024-01-01", "sex": "F"}])
    r = history.litter_sizes(history.parsed_history(live, archive)).first()
    assert (r.mother, r.dob_clean, r.n_pups, r.n_female, r.n_male, r.father_cells) == ("9", dt.date(2024, 1, 1), 3, 2, 1, 2)


def test_union_keeps_every_row(spark, data_root):
    live = tables.colony_sheet(spark, f"{data_root}/odd")
    archive = tables.colony_archive(spark, f"{data_root}/odd")
    assert history.live_archive_union(live, archive).count() == live.count() + archive.count()


def test_approx_distinct_within_five_percent(spark, data_root):
    live = tables.colony_sheet(spark, f"{data_root}/sf0.01")
    archive = tables.colony_archive(spark, f"{data_root}/sf0.01")
    hist = history.parsed_history(live, archive)
    approx = {r.lineage: r.n_tags_approx for r in history.approx_distinct_tags(hist).collect()}
    exact = {r.lineage: r.n for r in hist.where("lineage IS NOT NULL AND tag_clean IS NOT NULL")
             .groupBy("lineage").agg(F.countDistinct("tag_clean").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_age_quantile_ranks(spark, data_root):
    from vivarium.operators import reports

    living = colony.living_colony(tables.colony_sheet(spark, f"{data_root}/sf0.01"))
    got = {r.lineage: r for r in reports.approx_age_quantiles(living).collect()}
    ages = {}
    for r in living.where("lineage IS NOT NULL AND dob_clean IS NOT NULL").select("lineage", "dob_clean").collect():
        ages.setdefault(r.lineage, []).append(float((dt.date(2026, 12, 1) - r.dob_clean).days))
    for lineage, values in ages.items():
        values.sort()
        n = len(values)
        g = got[lineage]
        assert g.n_animals == n
        for q, v in ((0.5, g.median_age_days), (0.9, g.p90_age_days)):
            target = -(-q * n // 1)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert any(abs(rank - target) <= 0.01 * n + 1e-9 for rank in ranks)


def test_sheet_validation_flags(spark):
    rows = [{}, {"cage": "== HAT room =="}, {"tag": "t12", "sex": "F", "cage": "C1", "dob": "2021-02-30", "plate": "T1"},
            {"tag": "12", "sex": "m", "cage": "C1", "dob": "2021-02-03"}]
    got = {r.sheet_row: r for r in history.sheet_validation(colony.parsed_sheet(sheet(spark, rows))).collect()}
    assert got[0].blank_row and not got[0].header_row and not got[0].missing_tag
    assert got[1].header_row and not got[1].no_cage
    assert got[2].odd_tag and got[2].bad_dob and got[2].bad_plate and not got[2].missing_tag
    assert not got[3]["_flagged"]
