"""A table written one micro-batch at a time, replay-safe.

Each micro-batch of a ``foreachBatch`` sink writes its rows into a folder of its own, named by
the stream and the batch number. A batch replayed after a failure rewrites its own folder with
the same rows and never adds a second copy. A stream whose checkpoint is lost starts as a new
stream with new folders, so it neither overwrites nor hides what the earlier one stored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from roastery.streaming.files import BatchKey, path_exists

SEED = BatchKey("none", -1)


@dataclass(frozen=True)
class BatchTable:
    """``partition_by`` adds folders below each batch (such as a month), so readers that
    filter on those columns only list and read the folders they need."""

    root: str
    schema: StructType
    partition_by: tuple[str, ...] = ()

    def _folder(self, key: BatchKey) -> str:
        return f"{self.root}/stream_id={key.stream}/batch_id={key.number}"

    def ensure(self, spark: SparkSession) -> None:
        """Create the table (an empty seed batch) if it does not exist."""
        if not path_exists(spark, self._folder(SEED)):
            self.write(spark.createDataFrame([], self.schema), SEED)

    def write(self, df: DataFrame, key: BatchKey) -> None:
        """Store the rows of a micro-batch, replacing an earlier attempt of it."""
        rows = df.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields])
        rows.write.mode("overwrite").partitionBy(*self.partition_by).parquet(self._folder(key))

    def read(self, spark: SparkSession, where: Column | None = None) -> DataFrame:
        """The stored rows; ``where`` may also name ``stream_id`` and ``batch_id``."""
        self.ensure(spark)
        keys = [StructField("stream_id", StringType()), StructField("batch_id", LongType())]
        rows = spark.read.schema(StructType([*self.schema.fields, *keys])).parquet(self.root)
        return (rows if where is None else rows.where(where)).select(*self.schema.names)

    def others(self, spark: SparkSession, key: BatchKey) -> DataFrame:
        """Rows that any other micro-batch wrote, of this stream or an earlier one."""
        return self.read(spark, (F.col("stream_id") != key.stream) | (F.col("batch_id") != key.number))
