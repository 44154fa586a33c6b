"""Every named query of the library as a function of (spark, data_dir).

Each reads the tables it needs from ``data_dir`` and returns a lazy DataFrame
with the documented columns.  Parameters that a user would change (dates,
lineages, patterns) are keyword arguments with the colony's usual values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vivarium.functions import remap_lineage
from vivarium.operators import colony, history, refresh, reports, selection, updates
from vivarium.sources import tables
from vivarium.session import scratch_path
from vivarium.sources.tables import SHEET_COLUMNS
from vivarium.streaming import manifests as manifest_stream
from vivarium.streaming import snapshots
from vivarium.streaming import status as status_stream

LIVING_COLUMNS = [
    "sheet_row", "tag", "tag_clean", "cage", "sex", "lineage", "color", "ear", "status", "dob_clean",
    "plate_id", "well_row", "well_column", "position", "cage_size", "disp_count", "disp_percent",
]


def _living(spark: SparkSession, data_dir: str) -> DataFrame:
    return colony.living_colony(tables.colony_sheet(spark, data_dir))


def _living_geno(spark: SparkSession, data_dir: str) -> DataFrame:
    return colony.with_genotype(_living(spark, data_dir))


# ---------------------------------------------------------------- row parsers

def status_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    df = colony.with_status(tables.colony_sheet(spark, data_dir))
    return df.select("sheet_row", "status", "parsed_dod", "dead", "transferred", "dispensable")


def birth_date_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    return colony.with_dob(tables.colony_sheet(spark, data_dir)).select("sheet_row", "dob_clean")


def tag_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    df = colony.with_tags(tables.colony_sheet(spark, data_dir))
    return df.select("sheet_row", "tag_clean", "tag_label", "tag_stripped")


def plate_position_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    df = colony.with_plate_position(tables.colony_sheet(spark, data_dir))
    return df.select("sheet_row", "plate_id", "well_row", "well_column", "position")


def genotype_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    df = colony.with_genotype(tables.colony_sheet(spark, data_dir))
    return df.select(
        "sheet_row", "e_num", "i_num", "s_num", "ina_num", "summed_hgrnas", "summed_hgrnas_active",
        "early_and_mid_ct", "mutation_score",
    )


def lineage_remap(spark: SparkSession, data_dir: str) -> DataFrame:
    df = tables.colony_sheet(spark, data_dir)
    return df.select("sheet_row", "lineage", remap_lineage(F.col("lineage")).alias("lineage_canonical"))


# ------------------------------------------------------------ cleaned colony

def live_colony_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return _living(spark, data_dir).select(*LIVING_COLUMNS)


def cage_disp_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return _living(spark, data_dir).select("sheet_row", "cage", "cage_size", "disp_count", "disp_percent")


def colony_file_import(spark: SparkSession, data_dir: str) -> DataFrame:
    df = colony.import_colony(tables.colony_sheet(spark, data_dir))
    return df.select(
        "sheet_row", "tag", "tag_clean", "cage", "sex", "lineage", "ear", "status", "parsed_dod", "dob_clean",
        "plate_id", "well_row", "well_column", "position", "cage_size", "disp_count", "disp_percent",
    )


def living_colony_import(spark: SparkSession, data_dir: str) -> DataFrame:
    df = colony.import_colony(tables.colony_sheet(spark, data_dir), drop_dead=True, cages_only=True)
    return df.select(
        "sheet_row", "tag", "tag_clean", "cage", "sex", "lineage", "ear", "status", "dob_clean",
        "plate_id", "well_row", "well_column", "position", "cage_size", "disp_count", "disp_percent",
    )


def colony_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return colony.colony_stats(tables.colony_sheet(spark, data_dir))


# ------------------------------------------------------------------- reports

def cage_consolidation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.cage_consolidation(_living(spark, data_dir))


def female_consolidation(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.female_consolidation(_living(spark, data_dir))


def cage_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.cage_status_counts(_living(spark, data_dir))


def lineage_sex_census(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.lineage_sex_census(_living(spark, data_dir))


def column_fill_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.column_fill_counts(tables.colony_sheet(spark, data_dir), SHEET_COLUMNS)


def lineage_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.lineage_spellings(tables.colony_sheet(spark, data_dir)).select(
        "lineage", "first_sheet_row", "n_rows", "first_seen"
    )


def euthanasia_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.euthanasia_sheet(_living(spark, data_dir))


def breeder_cage_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.breeder_cage_roster(_living_geno(spark, data_dir))


def status_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.status_rollup(_living(spark, data_dir))


def transfer_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.transfer_report(_living(spark, data_dir))


def female_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.female_availability(_living(spark, data_dir))


def availability_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.availability_by_status(_living(spark, data_dir))


def transgene_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.transgene_summary(_living(spark, data_dir))


def genotyping_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.genotyping_backlog(_living(spark, data_dir))


def cohort_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.cohort_summary(_living(spark, data_dir))


def genotype_count_maxima(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.genotype_count_maxima(_living_geno(spark, data_dir))


def monthly_births(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_births(_living(spark, data_dir))


def quarterly_births(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.quarterly_births(colony.import_colony(tables.colony_sheet(spark, data_dir)))


def monthly_lineage_cages(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_lineage_cages(_living(spark, data_dir))


def top_e_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_e_count(_living_geno(spark, data_dir))


def genotype_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.genotype_shares(top_e_count(spark, data_dir))


def genotype_share_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.weighted_histogram(genotype_shares(spark, data_dir), "rank", "variable", "value", bins=10)


def cage_tag_contiguity(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.cage_tag_contiguity(_living(spark, data_dir))


# Lineage patterns whose best animals are offered for distribution.
DISTRIBUTION_PATTERNS = ["#3", "#5", "ins14", "fCas9", "PBF"]


def top_active_per_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_active_per_lineage(_living_geno(spark, data_dir), DISTRIBUTION_PATTERNS, k=5)


def dispensable_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.dispensable_ranking(_living(spark, data_dir))


def lineage_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.lineage_overview(_living_geno(spark, data_dir))


def approx_age_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_age_quantiles(_living(spark, data_dir))


# ----------------------------------------------------------------- selection

def age_window(spark: SparkSession, data_dir: str) -> DataFrame:
    df = selection.age_window(_living(spark, data_dir), "2026-09-16", 13, 8, "PB#", "M")
    return df.select("sheet_row", "tag", "cage", "sex", "lineage", "dob_clean", "window_start", "window_end")


def _cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    return selection.shipment_cohort(_living(spark, data_dir))


def shipment_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cohort(spark, data_dir).select(
        "cohort", "ship_order", "sheet_row", "tag", "cage", "sex", "lineage", "genotype", "dob_clean"
    )


def repository_shipment_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cohort(spark, data_dir).select(
        "ship_order", "tag", "cage", F.col("raw_ear").alias("ear"), "sex", "color", "genotype", "dob", "lineage"
    )


def shipment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return selection.shipment_summary(_cohort(spark, data_dir))


def notes_search(spark: SparkSession, data_dir: str) -> DataFrame:
    df = selection.notes_search(_living(spark, data_dir), "dermatitis|vet noted")
    return df.select("sheet_row", "tag", "cage", "notes")


def tag_search(spark: SparkSession, data_dir: str) -> DataFrame:
    return selection.tag_search(_living(spark, data_dir)).select("sheet_row", "tag", "cage", "sex", "lineage")


def freezer_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return selection.freezer_samples(_living(spark, data_dir))


def shipment_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return selection.shipment_candidates(_living(spark, data_dir))


def cagemates(spark: SparkSession, data_dir: str) -> DataFrame:
    df = selection.cagemates(_living(spark, data_dir))
    return df.select("sheet_row", "tag", "cage", "sex", "color", "lineage", "dob_clean")


def solo_males(spark: SparkSession, data_dir: str) -> DataFrame:
    df = selection.solo_males(_living(spark, data_dir))
    return df.select("sheet_row", "tag", "cage", "lineage", "dob_clean", "status")


def parents_of_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    df = selection.parents_of_lineage(_living(spark, data_dir))
    return df.select("sheet_row", "tag", "cage", "sex", "lineage", "genotype", "status")


# ------------------------------------------------------------------ breeding


# -------------------------------------------------------------------- plates


# ------------------------------------------------------------------- history

def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.parsed_history(tables.colony_sheet(spark, data_dir), tables.colony_archive(spark, data_dir))


def live_archive_union(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.live_archive_union(tables.colony_sheet(spark, data_dir), tables.colony_archive(spark, data_dir))


def sheet_search(spark: SparkSession, data_dir: str, pattern: str = "sperm|freezer|tube") -> DataFrame:
    found = history.search_cells(live_archive_union(spark, data_dir), pattern)
    return found.select("sheet", "sheet_row", "matched_columns", "tag", "cage", "ear", "sex", "color", "dob", "lineage", "plate")


def archive_rollover(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.archive_rollover(tables.colony_sheet(spark, data_dir), tables.colony_archive(spark, data_dir))


def parentage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.parentage_audit(_history(spark, data_dir))


def pedigree_three_generations(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.pedigree(_history(spark, data_dir), generations=3)


def litter_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.litter_sizes(_history(spark, data_dir))


def monthly_census(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.monthly_census(_history(spark, data_dir))


def note_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.note_links(
        history.live_archive_union(tables.colony_sheet(spark, data_dir), tables.colony_archive(spark, data_dir))
    )


def female_merge_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.female_merge_plan(_living(spark, data_dir))


def duplicate_animal_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.duplicate_animal_rows(tables.colony_sheet(spark, data_dir))


VALIDATION_FLAGS = ["blank_row", "header_row", "missing_tag", "odd_tag", "bad_dob", "bad_sex", "no_cage", "bad_plate"]


def sheet_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    flagged = history.sheet_validation(colony.parsed_sheet(tables.colony_sheet(spark, data_dir)))
    return flagged.where(F.col("_flagged")).select("sheet_row", *VALIDATION_FLAGS)


def approx_distinct_tags_by_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.approx_distinct_tags(_history(spark, data_dir))


def lineage_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.lineage_survival(_history(spark, data_dir))


def breeder_transmission(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.breeder_transmission(colony.with_genotype(_history(spark, data_dir)))


# ------------------------------------------------------------- status edits


def cage_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    merged = updates.merge_updates(tables.colony_sheet(spark, data_dir), tables.status_updates(spark, data_dir))
    return reports.cage_conflicts(history.sheet_validation(colony.parsed_sheet(merged)))


def status_updates_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    merged = updates.merge_updates(tables.colony_sheet(spark, data_dir), tables.status_updates(spark, data_dir))
    return merged.select("sheet_row", "tag", "cage", "dod", "n_updates", "last_recorded_at")


def status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return updates.status_history(tables.status_updates(spark, data_dir))


def cage_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    return updates.cage_moves(tables.colony_sheet(spark, data_dir), tables.status_updates(spark, data_dir))


def cage_occupancy_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return updates.cage_occupancy_history(tables.colony_sheet(spark, data_dir), tables.status_updates(spark, data_dir))


def update_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    return updates.update_lateness(tables.status_updates(spark, data_dir))


def current_cage_consolidation(spark: SparkSession, data_dir: str) -> DataFrame:
    merged = updates.merge_updates(tables.colony_sheet(spark, data_dir), tables.status_updates(spark, data_dir))
    current = merged.select("sheet_row", *SHEET_COLUMNS)
    return reports.cage_consolidation(colony.living_colony(current))


# ----------------------------------------------------------------- streaming

def _stream_source(data_dir: str, name: str) -> str:
    # A glob, so the file source accepts a single Parquet file as its input.
    path = tables.table_path(data_dir, name)
    return path[:-1] + "[" + path[-1] + "]"


def manifest_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    run = scratch_path(spark, "manifest-ingest")
    q = manifest_stream.start_manifest_ingest(
        spark, _stream_source(data_dir, "manifest_files"), f"{run}/breeders", f"{run}/checkpoint"
    )
    q.awaitTermination()
    return manifest_stream.read_breeder_table(spark, f"{run}/breeders")


def current_status_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    run = scratch_path(spark, "current-status")
    q = status_stream.start_current_status(
        spark, _stream_source(data_dir, "status_updates"), f"{run}/current", f"{run}/checkpoint"
    )
    q.awaitTermination()
    return snapshots.read_latest(spark, f"{run}/current")


def hourly_update_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    run = scratch_path(spark, "hourly-counts")
    q = status_stream.start_hourly_counts(
        spark, _stream_source(data_dir, "status_updates"), f"{run}/hourly", f"{run}/checkpoint"
    )
    q.awaitTermination()
    return snapshots.read_latest(spark, f"{run}/hourly")
