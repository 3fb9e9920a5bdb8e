"""The incremental fault-report pipeline: landed files -> raw report table -> structured table.

Two chained streams with separate checkpoints:

1. raw: new files whose name ends in ``.pdf``; per path only its first version is taken (a file
   rewritten in place is not read again) and its bytes become text in the JVM. Which paths were
   taken is kept in the stream's state, partitioned by path, so a batch reads nothing but its own
   files, however many reports are stored.
2. structured: a file stream over the raw table; named fields are extracted from the text.

Both tables are written by Spark's exactly-once file sink: readers see whole batches, and a replayed
batch adds nothing. :class:`ReportWarehouse` keeps versions of the pair and names the current one.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from roastery.operators import documents as docs
from roastery.sources.schemas import columns
from roastery.streaming.files import create_marker, ensure_table, file_names, folder_stream, to_file_table

RAW_SCHEMA = columns(
    "source_file STRING, raw_text STRING, ingested_at TIMESTAMP, parse_error STRING, "
    "path STRING, modification_time TIMESTAMP, run INT"
)
LISTING_SCHEMA = columns("path STRING, modification_time TIMESTAMP, length BIGINT, content BINARY")

STRUCTURED_COLUMNS = ["source_file", *docs.REPORT_FIELDS, "extracted_at"]
STRUCTURED_SCHEMA = StructType(
    columns("source_file STRING, " + ", ".join(f"{name} STRING" for name in docs.REPORT_FIELDS) + ", extracted_at TIMESTAMP").fields
    + columns("path STRING, modification_time TIMESTAMP, run INT").fields
)


@dataclass(frozen=True)
class ReportTables:
    """Where one deployment of the pipeline keeps its tables and stream progress."""

    root: str

    @property
    def raw(self) -> str:
        return f"{self.root}/fault_reports_raw"

    @property
    def structured(self) -> str:
        return f"{self.root}/fault_reports_structured"

    @property
    def raw_checkpoint(self) -> str:
        return f"{self.root}/_checkpoints/fault_reports_raw"

    @property
    def structured_checkpoint(self) -> str:
        return f"{self.root}/_checkpoints/fault_reports_structured"


BINARY_FILE_SCHEMA = columns("path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY")


def binary_file_listing(spark: SparkSession, landing_dir: str, glob: str = "*.pdf") -> DataFrame:
    """The report landing folder read as a stream of files (binary-file source, only names
    matching ``glob``, subfolders included), in the listing layout the pipeline takes."""
    stream = folder_stream(
        spark, landing_dir, BINARY_FILE_SCHEMA, "binaryFile", pathGlobFilter=glob, recursiveFileLookup="true"
    )
    return stream.select("path", F.col("modificationTime").alias("modification_time"), "length", "content")


def once_per_path(listing: DataFrame, latest: bool = False) -> DataFrame:
    """Of a stream of file versions, one for each path that was not taken before: the earliest of its
    micro-batch, or the ``latest``. Only a mark for each path stays in the stream's state."""

    def take(_: tuple[str], versions: Iterator[pd.DataFrame], taken: GroupState) -> Iterator[pd.DataFrame]:
        if taken.exists:
            return
        taken.update((True,))
        found = pd.concat(versions).sort_values("modification_time", kind="stable")
        yield found.tail(1) if latest else found.head(1)

    files = listing.select(*LISTING_SCHEMA.names)
    return files.groupBy("path").applyInPandasWithState(take, LISTING_SCHEMA, "taken BOOLEAN", "append", GroupStateTimeout.NoTimeout)


def ingest_raw(listing: DataFrame, tables: ReportTables, suffix: str = ".pdf", latest: bool = False, run: int | None = None) -> None:
    """Stream new report files into the raw report table: one row per path, marked with ``run``."""
    ensure_table(listing.sparkSession, tables.raw, RAW_SCHEMA)
    files = once_per_path(listing.where(docs.name_matches("path", suffix)), latest)
    to_file_table(docs.raw_reports(files).withColumn("run", F.lit(run).cast("int")), tables.raw, tables.raw_checkpoint)


def extract_structured(spark: SparkSession, tables: ReportTables) -> None:
    """Stream new raw report rows into the structured report table."""
    ensure_table(spark, tables.structured, STRUCTURED_SCHEMA)
    rows = docs.extract_fields(folder_stream(spark, tables.raw, RAW_SCHEMA), keep=["path", "modification_time", "run"])
    to_file_table(rows, tables.structured, tables.structured_checkpoint)


def run_incremental(
    spark: SparkSession, listing: DataFrame, tables: ReportTables, latest: bool = False, run: int | None = None
) -> DataFrame:
    """One run of both streams over whatever has landed; returns the structured table."""
    ingest_raw(listing, tables, latest=latest, run=run)
    extract_structured(spark, tables)
    return read_structured(spark, tables)


def read_raw(spark: SparkSession, tables: ReportTables) -> DataFrame:
    return spark.read.schema(RAW_SCHEMA).parquet(tables.raw)


def read_structured(spark: SparkSession, tables: ReportTables) -> DataFrame:
    return structured_rows(spark, tables).select(*STRUCTURED_COLUMNS)


def structured_rows(spark: SparkSession, tables: ReportTables) -> DataFrame:
    """The structured table with the file version and the run that each row comes from."""
    return spark.read.schema(STRUCTURED_SCHEMA).parquet(tables.structured)


@dataclass(frozen=True)
class ReportWarehouse:
    """Versions of the report tables below one folder; an empty marker file names each finished one.

    The newest marker names the current version. It is written last, so readers see the tables
    before a rebuild or those after it, never a part. Every version has stream progress of its own,
    so later runs carry on from the current tables. A rebuild that failed leaves a folder that
    nobody reads. One writer at a time is assumed.
    """

    root: str

    def current(self, spark: SparkSession) -> ReportTables | None:
        """The tables to read, or None before the first finished run."""
        finished = file_names(spark, f"{self.root}/finished")
        return ReportTables(f"{self.root}/versions/{max(finished)}") if finished else None

    def update(self, spark: SparkSession, listing: DataFrame, run: int | None = None) -> ReportTables:
        """Add the files that have landed since the last run, each in its first version."""
        tables = self.current(spark)
        if tables is None:
            return self._new_version(spark, listing, latest=False, run=run)
        run_incremental(spark, listing, tables, run=run)
        return tables

    def rebuild(self, spark: SparkSession, listing: DataFrame, run: int | None = None) -> ReportTables:
        """Read all landed files again, each in its latest version, into tables that replace the current ones.

        ``listing`` must give all files in one micro-batch, which is what file streams without a limit do.
        """
        return self._new_version(spark, listing, latest=True, run=run)

    def _new_version(self, spark: SparkSession, listing: DataFrame, latest: bool, run: int | None) -> ReportTables:
        number = 1 + max((int(name.split("-")[0]) for name in file_names(spark, f"{self.root}/finished")), default=0)
        name = f"{number:08d}-{uuid.uuid4().hex}"
        tables = ReportTables(f"{self.root}/versions/{name}")
        run_incremental(spark, listing, tables, latest, run)
        create_marker(spark, f"{self.root}/finished/{name}")
        return tables
