"""Fault-report jobs: layout parsing, the incremental and full-refresh pipelines, and
questions over the extracted reports.

The landing folder is the ``fault_report_files`` listing of a data folder: one row per
file version as a binary-file reader sees it (path, modification time, length, bytes).
Tables and stream checkpoints go to a fresh folder of each run under the shared
checkpoint folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roastery.operators import documents as docs
from roastery.session import new_run_dir
from roastery.sources.tables import Tables
from roastery.streaming import documents as pipeline
from roastery.streaming.files import landed_stream


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).fault_report_files


def current_report_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct .pdf path in its latest version."""
    f = _files(spark, data_dir)
    return docs.first_versions(f.where(docs.name_matches("path")), latest=True)


def structured_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The structured reports the incremental pipeline holds once every file is processed
    (first version of each .pdf path), computed in one batch pass."""
    f = _files(spark, data_dir)
    raw = docs.raw_reports(docs.first_versions(f.where(docs.name_matches("path"))))
    return docs.extract_fields(raw)


def parse_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered layout elements (title, heading, paragraph, table cell) of every current report."""
    return docs.layout_elements(current_report_files(spark, data_dir))


def fault_report_raw_ingest(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Stream new report files into the raw report table and return it.

    All three stream jobs continue from what an earlier call stored in the folder ``target``; without
    one they start in a fresh folder.
    """
    tables = pipeline.ReportTables(target or new_run_dir(spark, "fault_report_raw_ingest"))
    pipeline.ingest_raw(landed_stream(spark, data_dir, "fault_report_files"), tables)
    return pipeline.read_raw(spark, tables).select("source_file", "raw_text", "ingested_at")


def fault_report_extract(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Raw report rows to the structured report table (seven named fields per file)."""
    return fault_report_incremental(spark, data_dir, target)


def fault_report_incremental(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Both chained streams over the files that have landed since the last run."""
    tables = pipeline.ReportTables(target or new_run_dir(spark, "fault_report_incremental"))
    return pipeline.run_incremental(spark, landed_stream(spark, data_dir, "fault_report_files"), tables)


def fault_report_full_refresh(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Rebuild raw and structured tables from the files as they are now; readers of the warehouse in
    ``target`` keep its earlier tables until the new ones are complete."""
    warehouse = pipeline.ReportWarehouse(target or new_run_dir(spark, "fault_report_full_refresh"))
    tables = warehouse.rebuild(spark, landed_stream(spark, data_dir, "fault_report_files"))
    return pipeline.read_structured(spark, tables)


def extraction_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Field-by-field differences: first-version extraction against the full refresh."""
    first = structured_reports(spark, data_dir)
    latest = docs.extract_fields(docs.raw_reports(current_report_files(spark, data_dir)))
    return docs.extraction_diff(first, latest)


def reports_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extracted reports, newest report date first."""
    return docs.reports_by_date(structured_reports(spark, data_dir))


def latest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest extracted report per machine."""
    return docs.latest_report(structured_reports(spark, data_dir))


def recurring_reports(spark: SparkSession, data_dir: str, min_count: int = 2) -> DataFrame:
    """Machines with the same fault code in at least two extracted reports."""
    return docs.recurring_reports(structured_reports(spark, data_dir), min_count)
