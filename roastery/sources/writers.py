"""Writers for stored tables and exports.

Files are written by the executors in parallel; only an explicit single-file export
funnels rows into one task (``coalesce(1)``), and only when asked for.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterator, Sequence
from functools import reduce

from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Export formats the file export accepts.
EXPORT_FORMATS = ("csv", "parquet")

#: How exported text files mark a null, so that nulls and empty strings both survive.
NULL_TEXT = "\\N"

#: Rows per output file; keeps the hot partition from producing one giant file.
MAX_RECORDS_PER_FILE = 5_000_000


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Store ``df`` as Parquet at ``path``."""
    df.write.mode(mode).option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).parquet(path)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Compute a query, replace its stored result whole, and return the stored rows.

    Reading the written table back cuts the lineage, so later steps (and retries after
    a lost executor) start from the stored files instead of recomputing the query.
    """
    write_table(df, path, "overwrite")
    return df.sparkSession.read.parquet(path)


def curve_position(df: DataFrame, keys: Sequence[str], bits: int = 5) -> Column:
    """Place of a row on a Z-shaped curve through all ``keys`` (numbers or dates), so that rows that are
    near on the curve are near in each key.

    Each key is cut into 2^bits parts with about equally many rows, by one pass over ``df`` that returns
    only the cuts; the bits of the parts are then interleaved. Nulls are in the first part.
    """
    shares = [n / 2**bits for n in range(1, 2**bits)]
    cuts = df.agg(*[F.percentile_approx(key, shares).alias(key) for key in keys]).first()
    place = F.lit(0)
    for nth, key in enumerate(keys):
        above = [F.coalesce(F.col(key) > cut, F.lit(False)).cast("int") for cut in dict.fromkeys(cuts[key] or [])]
        part = reduce(Column.__add__, above, F.lit(0))
        for bit in range(bits):
            place = place + F.shiftleft(F.shiftright(part, bit).bitwiseAND(1), bit * len(keys) + len(keys) - 1 - nth)
    return place


def clustered_write(
    df: DataFrame, path: str, keys: Sequence[str], partitions: int | None = None, along_curve: bool = False
) -> DataFrame:
    """Store rows with nearby keys together so scans can skip files by min/max statistics.

    Rows are ordered by the first key, then the next; a filter on the first skips most files. With
    ``along_curve`` they follow :func:`curve_position`, and a filter on any of the keys does.

    Range partitioning samples the keys to cut balanced ranges; a hot key value is split
    across ranges by the sort on the remaining keys. The session's shuffle settings give the
    number of ranges unless ``partitions`` does. Returns the stored rows.
    """
    order = [curve_position(df, keys), *keys] if along_curve else list(keys)
    ranged = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    out = ranged.sortWithinPartitions(*order)
    return materialize(out, path)


def write_files(files: DataFrame, root: str) -> None:
    """Write the ``content`` of each row as a file of its own, at its ``path`` below the folder ``root``.

    ``root`` is a shared folder or the address of a store that Arrow can write to. The tasks write the
    files. Each gets its name once it is complete and replaces an earlier file of that name, so readers
    never see part of a file, and a repeated task leaves no second copy. Paths must be distinct.
    """

    def write(rows: Iterator[Row]) -> None:
        store, folder = fs.FileSystem.from_uri(root)
        attempt = TaskContext.get().taskAttemptId()
        for row in rows:
            target = posixpath.join(folder, row.path.lstrip("/"))
            store.create_dir(posixpath.dirname(target), recursive=True)
            unfinished = f"{target}.{attempt}.unfinished"
            with store.open_output_stream(unfinished) as out:
                out.write(bytes(row.content or b""))
            store.move(unfinished, target)

    files.select("path", "content").foreachPartition(write)


def partitioned_write(df: DataFrame, path: str, keys: Sequence[str], mode: str = "overwrite") -> DataFrame:
    """Write one folder per key value and return the dataset read back (keys restored
    from the folder names under the declared types).

    Rows are rebalanced by key: a small key's rows meet in one task and make one file, and a key
    too large for a task is split over several, so neither tiny files nor a hot task result.
    """
    (
        df.hint("rebalance", *keys)
        .write.mode(mode)
        .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        .partitionBy(*keys)
        .parquet(path)
    )
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def file_export(
    df: DataFrame,
    path: str,
    fmt: str = "csv",
    single_file: bool = True,
    header: bool = True,
    mode: str = "overwrite",
) -> DataFrame:
    """Export ``df`` as CSV or Parquet and return the rows read back under the same schema.

    Any other format raises ``ValueError`` before anything is written. ``single_file``
    gathers the rows into one task and so one file; leave it off for large exports.
    """
    fmt = fmt.lower()
    if fmt not in EXPORT_FORMATS:
        raise ValueError(f"unsupported export format {fmt!r}; use one of {EXPORT_FORMATS}")
    out = df.coalesce(1) if single_file else df
    writer = out.write.mode(mode)
    spark = df.sparkSession
    if fmt == "csv":
        (
            writer.option("header", header)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("emptyValue", '""')
            .option("nullValue", NULL_TEXT)
            .option("escape", '"')
            .csv(path)
        )
        return read_csv(spark, path, df.schema, header)
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def read_csv(spark: SparkSession, path: str, schema: StructType, header: bool = True) -> DataFrame:
    """Read comma-separated files under a declared schema (no inference), keeping empty
    strings distinct from nulls and leading zeros of text columns."""
    return (
        spark.read.schema(schema)
        .option("header", header)
        .option("mode", "FAILFAST")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("emptyValue", "")
        .option("nullValue", NULL_TEXT)
        .option("multiLine", True)
        .csv(path)
    )


def typed_table_load(
    spark: SparkSession,
    tables: dict[str, tuple[DataFrame, Sequence[str]]],
    root: str,
) -> DataFrame:
    """Load tables under their declared types, replacing earlier content.

    Required columns are checked for every table first; a null in any of them fails the
    whole load before anything is written. Returns one row per table with the number of
    rows stored, counted from the written files.
    """
    for name, (df, required) in tables.items():
        if required:
            bad = df.where(F.greatest(*[F.col(c).isNull() for c in required], F.lit(False))).limit(1).count()
            if bad:
                raise ValueError(f"{name}: required column(s) {list(required)} contain nulls; nothing was loaded")
    counts = None
    for name, (df, _) in tables.items():
        path = f"{root}/{name}"
        write_table(df, path)
        c = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        counts = c if counts is None else counts.unionByName(c)
    return counts
