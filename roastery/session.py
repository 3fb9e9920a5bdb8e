"""Session conventions shared by every job.

* Times are interpreted in UTC, so hour and day boundaries do not depend on where the
  Spark driver runs.
* Jobs that write tables or stream checkpoints put them under the shared folder that the
  cluster names in ``spark.checkpoint.dir`` (else inside the warehouse folder); each run
  takes a fresh sub-folder, so nothing written by an earlier run is ever removed.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

#: Settings the jobs rely on. Adaptive execution re-plans joins and splits skewed
#: partitions at run time (one store holds about a tenth of all sales lines).
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def use_utc(spark: SparkSession) -> None:
    """Apply the session settings the jobs need (UTC clock, adaptive execution)."""
    for key, value in SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for stored tables and stream checkpoints.

    ``spark.checkpoint.dir`` (or the context's checkpoint directory) when set; otherwise a
    folder inside ``spark.sql.warehouse.dir``, which a cluster keeps on shared storage.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_roastery_checkpoints"
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Give ``DataFrame.checkpoint()`` a directory when the session has none set."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{checkpoint_root(spark)}/roastery/{job}/run-{stamp}-{uuid.uuid4().hex[:12]}"


def table_path(data_dir: str, name: str) -> str:
    """Path of a stored table inside a data folder (one Parquet dataset per table)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"
