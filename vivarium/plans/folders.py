"""Queries over folders of exported files instead of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vivarium.operators import colony, plates
from vivarium.sources import delimited, files, workbooks
from vivarium.sources.tables import SHEET_COLUMNS


def export_folder_import(spark: SparkSession, folder: str, skip: int = 2) -> DataFrame:
    """Rows of a folder of master exports that have any cell filled, with the path of their ``file``."""
    return colony.drop_blank_rows(delimited.read_delimited(spark, folder, skip=skip, required=SHEET_COLUMNS, file_col="file"))


def workbook_folder_import(spark: SparkSession, folder: str) -> DataFrame:
    """Per workbook of a folder: whether it could be read, and the samples and tags in it."""
    return workbooks.workbook_contents(workbooks.scan_workbooks(spark, folder))


def input_folder_freshness(spark: SparkSession, manifests: str, plate_folder: str) -> DataFrame:
    """When each file of the manifest and workbook folders was last modified."""
    return plates.file_freshness({
        "manifest": files.file_listing(spark, manifests, "*.tsv"), "workbook": files.file_listing(spark, plate_folder, "*.xlsx"),
    })
