"""File-stream sources and idempotent sinks.

Streams read landed files under a declared schema (never inferred). Each sink is
idempotent, so a micro-batch replayed after a failure, or a rerun over files already
seen, adds nothing:

* :func:`to_file_table` uses Spark's file sink, whose commit log makes appends
  exactly-once for readers of the table folder;
* :func:`append_new_keys` is for ``foreachBatch``: it appends only rows whose key is not
  already stored, which also makes a replayed batch a no-op.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import Future
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from roastery.session import table_path, use_utc
from roastery.sources.schemas import BY_NAME
from roastery.sources.writers import NULL_TEXT


class BatchKey(NamedTuple):
    """A micro-batch: the id of its stream, which lives as long as the checkpoint, and its number."""

    stream: str
    number: int


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs_path(spark, path)
    return bool(fs.exists(p))


def is_directory(spark: SparkSession, path: str) -> bool:
    p, fs = _fs_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def file_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files in a folder; none if it doesn't exist."""
    p, fs = _fs_path(spark, path)
    return [entry.getPath().getName() for entry in fs.listStatus(p)] if fs.exists(p) else []


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty file, which is there at once or not at all; fails if it exists."""
    p, fs = _fs_path(spark, path)
    fs.create(p, False).close()


def landed_stream(
    spark: SparkSession,
    data_dir: str,
    name: str,
    schema: StructType | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A file stream over the landed files of table ``name`` in ``data_dir``.

    The table is either a folder of Parquet files (each new file is new input) or a
    single file ``name.parquet`` in the landing folder, selected with a name filter.
    """
    use_utc(spark)
    schema = schema or BY_NAME[name]
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", path.rsplit("/", 1)[1]).parquet(path.rsplit("/", 1)[0])


def folder_stream(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet", **options) -> DataFrame:
    """A file stream over a folder (Parquet, CSV with a header, or binary files)."""
    use_utc(spark)
    reader = spark.readStream.schema(schema)
    for k, v in options.items():
        reader = reader.option(k, v)
    if fmt == "csv":
        return (
            reader.option("header", True)
            .option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("emptyValue", "")
            .option("nullValue", NULL_TEXT)
            .option("multiLine", True)
            .csv(path)
        )
    if fmt == "binaryFile":
        return reader.format("binaryFile").load(path)
    return reader.parquet(path)


def to_file_table(stream: DataFrame, table_dir: str, checkpoint: str, partition_by: Sequence[str] = ()) -> StreamingQuery:
    """Append a stream to a Parquet table with Spark's exactly-once file sink; process
    everything available now and stop."""
    w = stream.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    q = w.trigger(availableNow=True).start(table_dir)
    q.awaitTermination()
    return q


def run_batches(stream: DataFrame, handler: Callable[[DataFrame, BatchKey], None], checkpoint: str) -> StreamingQuery:
    """Run ``handler(batch, key)`` on every micro-batch available now, then stop."""
    stream_id: Future[str] = Future()
    q = (
        stream.writeStream.foreachBatch(lambda batch, number: handler(batch, BatchKey(stream_id.result(), number)))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    stream_id.set_result(q.id)
    q.awaitTermination()
    return q


def ensure_table(spark: SparkSession, table_dir: str, schema: StructType) -> None:
    """Create an empty Parquet table with ``schema`` if the folder does not exist yet."""
    if not path_exists(spark, table_dir):
        spark.createDataFrame([], schema).write.mode("append").parquet(table_dir)


def append_new_keys(batch: DataFrame, table_dir: str, keys: Sequence[str]) -> None:
    """Append the rows of ``batch`` whose ``keys`` are not yet in the table.

    Only the key columns of the stored table are read (column pruning), and the anti-join
    is a shuffle on the keys, so it scales with the table instead of the driver.
    """
    spark = batch.sparkSession
    ensure_table(spark, table_dir, batch.schema)
    stored = spark.read.schema(batch.schema).parquet(table_dir).select(*keys)
    new = batch.join(stored, list(keys), "left_anti")
    new.write.mode("append").parquet(table_dir)
