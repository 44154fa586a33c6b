"""Runnable jobs: read the inputs, build the reports and write them dated.

Each job returns a dict describing what it wrote and what it found, and logs
the counts a colony manager checks (mice and cages before and after each
drop).  Outputs are replaced on rerun, inputs are never written.

Run from the command line, for example::

    python -m vivarium cage-consolidation --data /data/colony --out /reports --date 2026-12-01
"""

from __future__ import annotations

import argparse
import datetime as dt
import logging
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vivarium.operators import breeding, colony, generations, history, plates, refresh, reports, selection, updates
from vivarium.operators.core import with_position
from vivarium.plans import queries
from vivarium.session import leaves_only_results
from vivarium.sources import delimited, files, tables, workbooks, writers
from vivarium.sources.tables import SHEET_COLUMNS

log = logging.getLogger("vivarium")


def _counts(df: DataFrame) -> dict:
    row = colony.colony_counts(df).first()
    return {"n_mice": row["n_mice"], "n_cages": row["n_cages"], "alert": row["alert"]}


def load_sheet(spark: SparkSession, data_dir: str | None = None, export: str | None = None,
               sep: str = "\t") -> DataFrame:
    """The live sheet: a delimited export when given, else the data folder's table."""
    if export:
        return delimited.read_delimited(spark, export, sep=sep)
    return tables.colony_sheet(spark, data_dir)


@leaves_only_results
def cage_consolidation_job(spark: SparkSession, out_dir: str, run_date: dt.date,
                           data_dir: str | None = None, export: str | None = None) -> dict:
    """AllCages and FemaleCons reports from the live sheet."""
    sheet = load_sheet(spark, data_dir, export)
    before = _counts(colony.with_status(sheet))
    living = colony.living_colony(sheet).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        after = _counts(living)
        log.info("colony before dropping dead: %s; living: %s", before, after)
        out = {
            "before": before,
            "living": after,
            "AllCages": writers.write_report(reports.cage_consolidation(living), out_dir, "AllCages", run_date),
            "FemaleCons": writers.write_report(reports.female_consolidation(living), out_dir, "FemaleCons", run_date),
        }
    finally:
        living.unpersist()
    return out


@leaves_only_results
def colony_import_job(spark: SparkSession, export: str, out_dir: str, run_date: dt.date, sep: str = "\t",
                      skip: int = 0, drop_dead: bool = False, cages_only: bool = False,
                      columns: str | None = None, required: Sequence[str] = ("tag", "cage")) -> dict:
    """Clean a delimited master export into the colony table; ``skip`` leading
    lines of every export file (a title block) are not part of the table.  Dead
    animals and rows outside real cages are dropped on request.  ``columns`` names the set
    of columns to keep (see ``colony.COLUMN_SETS``; default all).  An export file that lacks one
    of the ``required`` columns stops the job with both names."""
    raw = delimited.read_delimited(spark, export, sep=sep, skip=skip, required=required)
    read = _counts(raw)
    nonblank = colony.drop_blank_rows(raw)
    after_blank = _counts(nonblank)
    cleaned = colony.import_colony(raw, drop_dead, cages_only)
    after_transfer = _counts(cleaned)
    if after_transfer["alert"]:
        log.warning("colony has %d cages: time to reorganise", after_transfer["n_cages"])
    log.info("read %s; after blank rows %s; after transfers %s", read, after_blank, after_transfer)
    return {
        "read": read,
        "after_blank_rows": after_blank,
        "after_transfers": after_transfer,
        "alert": after_transfer["alert"],
        "colony": writers.write_table(colony.select_columns(cleaned, columns) if columns else cleaned, out_dir, "colony", run_date),
    }


@leaves_only_results
def breeder_check_job(spark: SparkSession, out_dir: str, run_date: dt.date, data_dir: str | None = None,
                      manifests: str | None = None, export: str | None = None) -> dict:
    """Match every manifest breeder slot to the living colony."""
    manifest_rows = files.read_manifest_folder(spark, manifests) if manifests else tables.manifest_files(spark, data_dir)
    slots = breeding.breeder_slots(manifest_rows).persist(StorageLevel.MEMORY_AND_DISK)
    living = colony.living_colony(load_sheet(spark, data_dir, export)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        audit = breeding.breeder_audit(breeding.breeder_records(living, slots)).first().asDict()
        log.info("breeder audit: %s", audit)
        return {
            "audit": audit,
            "BreederCheck": writers.write_report(breeding.breeder_reconciliation(living, slots), out_dir, "BreederCheck", run_date),
            "MissingBreeders": writers.write_report(breeding.missing_breeders(living, slots), out_dir, "MissingBreeders", run_date),
        }
    finally:
        slots.unpersist()
        living.unpersist()


@leaves_only_results
def plate_job(spark: SparkSession, out_dir: str, run_date: dt.date, data_dir: str | None = None,
              workbook_dir: str | None = None, wells_dir: str | None = None) -> dict:
    """Quarantine bad workbooks, then write per workbook the layout, the sample list and the master rows.

    Of a folder of workbooks, those that cannot be read are listed with the reason."""
    out = {}
    if workbook_dir:
        scan = workbooks.scan_workbooks(spark, workbook_dir)
        rows = workbooks.workbook_rows(scan)
        out["Damaged"] = writers.write_report(workbooks.damaged_workbooks(scan), out_dir, "PlateDamaged", run_date)
    else:
        rows = tables.plate_sheets(spark, data_dir)
    wells = tables.well_positions(spark, wells_dir or data_dir)
    samples = plates.plate_samples(rows).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        problems = plates.duplicate_wells(samples, wells)
        grid = plates.plate_grid(samples, wells).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            return out | {
                "Quarantine": writers.write_report(problems, out_dir, "PlateQuarantine", run_date),
                "Layout": writers.write_report(plates.plate_layout(grid, plates.layout_columns(wells)), out_dir, "PlateLayout", run_date, partition_by=["workbook"]),
                "SampleList": writers.write_report(plates.plate_sample_list(grid), out_dir, "PlateSamples", run_date, partition_by=["workbook"]),
                "MasterRows": writers.write_report(plates.plate_master_rows(grid), out_dir, "PlateMaster", run_date, partition_by=["workbook"]),
            }
        finally:
            grid.unpersist()
    finally:
        samples.unpersist()


@leaves_only_results
def current_consolidation_job(spark: SparkSession, data_dir: str, out_dir: str, run_date: dt.date) -> dict:
    """The cage report after merging the delivered status and cage edits."""
    report = queries.current_cage_consolidation(spark, data_dir)
    return {"CurrentCages": writers.write_report(report, out_dir, "CurrentCages", run_date)}


@leaves_only_results
def status_merge_job(spark: SparkSession, data_dir: str, out_dir: str, run_date: dt.date) -> dict:
    """Write the colony with the edits applied and quarantine edits that fit no row."""
    sheet = tables.colony_sheet(spark, data_dir)
    edits = tables.status_updates(spark, data_dir)
    merged = updates.merge_updates(sheet, edits)
    return {
        "colony": writers.write_table(merged, out_dir, "colony-current", run_date),
        "quarantine": writers.write_table(updates.unmatched_updates(sheet, edits), out_dir, "update-quarantine", run_date),
    }


@leaves_only_results
def sheet_validation_job(spark: SparkSession, data_dir: str, out_dir: str, run_date: dt.date) -> dict:
    """Split the sheet into flagged rows (quarantine) and clean rows (passed on unchanged)."""
    flagged = history.sheet_validation(colony.parsed_sheet(tables.colony_sheet(spark, data_dir)))
    flagged = flagged.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        bad = flagged.where(F.col("_flagged")).select("sheet_row", *SHEET_COLUMNS, *queries.VALIDATION_FLAGS)
        good = flagged.where(~F.col("_flagged")).select("sheet_row", *SHEET_COLUMNS)
        return {
            "quarantine": writers.write_table(bad, out_dir, "sheet-quarantine", run_date),
            "clean": writers.write_table(good, out_dir, "sheet-clean", run_date),
        }
    finally:
        flagged.unpersist()


def _numbered(rows: DataFrame, sheet: DataFrame) -> DataFrame:
    """``rows`` numbered on from the last row of ``sheet``."""
    last = sheet.agg(F.max("sheet_row")).first()[0]
    order = [F.col("sheet_row").asc_nulls_last(), *[F.col(c) for c in SHEET_COLUMNS]]
    numbered = with_position(rows, "_row", order, start=0 if last is None else last + 1)
    return numbered.select(F.col("_row").cast("bigint").alias("sheet_row"), *SHEET_COLUMNS)


def _write_sheets(moved: DataFrame, live: DataFrame, archive: DataFrame, out_dir: str, run_date: dt.date) -> dict:
    """Write both sheets after rows moved between them.  Rows new to a sheet are numbered on from its last row.

    Both are made from the inputs, which stay as they are, so a run that was stopped is repeated
    without losing or doubling rows."""
    moved = moved.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        sheets = {}
        for name, before in {"live": live, "archive": archive}.items():
            own = moved.where(F.col("sheet") == name)
            stayed = own.where(F.col("from_sheet") == name).select("sheet_row", *SHEET_COLUMNS)
            sheets[name] = writers.write_table(
                stayed.unionByName(_numbered(own.where(F.col("from_sheet") != name), before)), out_dir, f"sheet-{name}", run_date
            )
        rows = {(r["from_sheet"], r["sheet"]): r["count"] for r in moved.groupBy("from_sheet", "sheet").count().collect()}
        added = rows.get(("plate", "live"), 0) + rows.get(("plate", "archive"), 0)
        counts = {"added": added, "moved": rows.get(("live", "archive"), 0)}
        counts["dropped"] = live.count() - counts["moved"] - rows.get(("live", "live"), 0)
        log.info("sheets written: %s", counts)
        return counts | sheets
    finally:
        moved.unpersist()


@leaves_only_results
def archive_rollover_job(spark: SparkSession, data_dir: str, out_dir: str, run_date: dt.date) -> dict:
    """Write the live and the archive sheet after dead and transferred animals moved to the archive."""
    live, archive = tables.colony_sheet(spark, data_dir), tables.colony_archive(spark, data_dir)
    return _write_sheets(history.archive_rollover(live, archive), live, archive, out_dir, run_date)


@leaves_only_results
def colony_refresh_job(spark: SparkSession, data_dir: str, out_dir: str, run_date: dt.date) -> dict:
    """The regular run: take over plate samples and delivered edits, archive who left, write both sheets.

    Edits that fit no animal of the live sheet are set aside."""
    live, archive = tables.colony_sheet(spark, data_dir), tables.colony_archive(spark, data_dir)
    samples, edits = plates.plate_samples(tables.plate_sheets(spark, data_dir)), tables.status_updates(spark, data_dir)
    grid = plates.plate_grid(samples, tables.well_positions(spark, data_dir))
    placed = refresh.with_plate_samples(live, archive, grid)
    written = _write_sheets(refresh.refresh_colony(live, archive, grid, edits), live, archive, out_dir, run_date)
    return written | {
        "edited": updates.merge_updates(placed, edits).where("n_updates > 0").count(),
        "quarantine": writers.write_table(updates.unmatched_updates(placed, edits), out_dir, "update-quarantine", run_date),
    }


@leaves_only_results
def master_upsert_job(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """Write the master sheet merged with the plate samples (same inputs give the same table)."""
    merged = queries.master_sheet_upsert(spark, data_dir)
    return {"master": writers.write_table(merged, out_dir, "master-sheet")}


@leaves_only_results
def colony_reports_job(spark: SparkSession, data_dir: str, out_dir: str, run_date: dt.date) -> dict:
    """The everyday dated reports over the live colony."""
    living = colony.living_colony(tables.colony_sheet(spark, data_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        geno = colony.with_genotype(living)
        slots = breeding.breeder_slots(tables.manifest_files(spark, data_dir))
        cohort = selection.shipment_cohort(living)
        candidates = selection.shipment_candidates(living)
        out = {
            "Euthanasia": reports.euthanasia_sheet(living),
            "Transfers": reports.transfer_report(living),
            "BreedingCandidates": breeding.breeding_candidates(geno, slots),
            "DispensableAnimals": reports.dispensable_ranking(living),
            "DispensableCages": reports.dispensable_cage_rollup(living),
            "Shipment": cohort.select("cohort", "ship_order", "sheet_row", "tag", "cage", "sex", "lineage", "genotype", "dob_clean"),
            "RepositoryShipment": queries.repository_shipment_sheet(spark, data_dir),
            "ShipmentCandidates": candidates,
            "ShipmentCandidateCounts": selection.candidate_counts(candidates),
            "MonthlyBirths": writers.pivot_periods(reports.monthly_births(living), ["lineage", "sex"]),
            "QuarterlyBirths": writers.pivot_periods(queries.quarterly_births(spark, data_dir), ["lineage", "sex"]),
        }
        written = {name: writers.write_report(df, out_dir, name, run_date) for name, df in out.items()}
        written["TopActive"] = writers.write_report(
            queries.top_active_per_lineage(spark, data_dir), out_dir, "TopActive", run_date, partition_by=["pattern"]
        )
        return written
    finally:
        living.unpersist()


@leaves_only_results
def colony_planning_job(spark: SparkSession, data_dir: str, out_dir: str, run_date: dt.date) -> dict:
    """Plan ahead: merge half-empty female cages, split crowded ones, chase genotypes, find inbred matings, and count the cages in use."""
    plan = queries.female_merge_plan(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    occupancy = queries.cage_occupancy_history(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        out = {
            "FemaleMergePlan": plan,
            "FemaleMergeCounts": reports.merge_plan_counts(plan),
            "CageConflicts": queries.cage_conflicts(spark, data_dir),
            "GenotypeReturns": queries.plate_genotype_returns(spark, data_dir),
            "RelatedMatings": queries.mating_relatedness(spark, data_dir).where("n_shared > 0"),
            "CageOccupancy": occupancy,
            "OccupiedCages": updates.occupied_cages(occupancy),
        }
        return {name: writers.write_report(df, out_dir, name, run_date) for name, df in out.items()}
    finally:
        plan.unpersist()
        occupancy.unpersist()


@leaves_only_results
def breeding_setup_job(spark: SparkSession, data_dir: str, out_dir: str, run_date: dt.date) -> dict:
    """Draft the next breeding setups as manifests, and report which lines need fresh stock."""
    sheets = tables.colony_sheet(spark, data_dir), tables.colony_archive(spark, data_dir)
    rows = history.parsed_history(*sheets)
    numbered = generations.generation_numbers(rows).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        reported = {
            "Generations": numbered,
            "LineageGenerations": generations.lineage_generations(colony.living_colony(sheets[0]), numbered),
            "OwnAncestors": generations.own_ancestors(rows, numbered),
        }
        written = {name: writers.write_report(df, out_dir, name, run_date) for name, df in reported.items()}
        return written | {"Breedings": writers.write_manifests(queries.breeding_setup_plan(spark, data_dir), out_dir, run_date)}
    finally:
        numbered.unpersist()


JOBS = {
    "breeding-setup": breeding_setup_job,
    "cage-consolidation": cage_consolidation_job,
    "colony-import": colony_import_job,
    "breeder-check": breeder_check_job,
    "plate-processing": plate_job,
    "current-consolidation": current_consolidation_job,
    "status-merge": status_merge_job,
    "sheet-validation": sheet_validation_job,
    "archive-rollover": archive_rollover_job,
    "colony-refresh": colony_refresh_job,
    "master-upsert": master_upsert_job,
    "colony-reports": colony_reports_job,
    "colony-planning": colony_planning_job,
}


def main(argv=None) -> dict:
    from vivarium.session import build_session

    p = argparse.ArgumentParser(prog="vivarium", description="Colony analytics jobs on Spark")
    p.add_argument("job", choices=sorted(JOBS))
    p.add_argument("--data", help="folder of the colony tables (Parquet)")
    p.add_argument("--out", required=True, help="output folder")
    p.add_argument("--date", help="run date yyyy-mm-dd (names the outputs); default today")
    p.add_argument("--export", help="delimited export of the live sheet")
    p.add_argument("--sep", default="\t", help="field separator of the export (default tab)")
    p.add_argument("--skip", type=int, default=0, help="leading lines of each export file above its header")
    p.add_argument("--columns", choices=sorted(colony.COLUMN_SETS), help="columns of the imported colony (default all)")
    p.add_argument("--manifests", help="folder of breeding manifest TSV files")
    p.add_argument("--workbooks", help="folder of plate workbooks (.xlsx)")
    p.add_argument("--master", help="Spark master, e.g. local[8]; default from the environment")
    a = p.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")
    spark = build_session(a.master)
    run_date = dt.date.fromisoformat(a.date) if a.date else dt.date.today()
    kwargs = {"out_dir": a.out}
    if a.job == "colony-import":
        result = colony_import_job(spark, a.export, a.out, run_date, sep=a.sep, skip=a.skip, columns=a.columns)
    elif a.job == "cage-consolidation":
        result = cage_consolidation_job(spark, a.out, run_date, data_dir=a.data, export=a.export)
    elif a.job == "breeder-check":
        result = breeder_check_job(spark, a.out, run_date, data_dir=a.data, manifests=a.manifests, export=a.export)
    elif a.job == "plate-processing":
        result = plate_job(spark, a.out, run_date, data_dir=a.data, workbook_dir=a.workbooks)
    elif a.job == "master-upsert":
        result = master_upsert_job(spark, a.data, **kwargs)
    else:
        result = JOBS[a.job](spark, a.data, a.out, run_date)
    for key, value in result.items():
        print(f"{key}: {value}")
    return result
