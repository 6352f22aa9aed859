"""Session settings and shared storage locations.

All operators assume a UTC session time zone: log times are UTC wall-clock times and days are UTC
days. Job entry points call :func:`prepare_session` before building plans, which also makes join
strategies depend on measured sizes only.

Intermediate and published tables go to the shared folder the cluster names in
``spark.checkpoint.dir``. Only a local session may fall back to a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


# Joins broadcast a side only when its size measured at run time is below this many bytes.
RUNTIME_BROADCAST_BYTES = 32 * 1024 * 1024


def prepare_session(spark: SparkSession) -> SparkSession:
    """Settings every job relies on.

    - The session time zone is UTC: day boundaries and log times depend on it.
    - Broadcast joins are chosen from sizes measured at run time, never from plan estimates.
      Estimates are unreliable here: daily prices come from an explode that multiplies the quote
      rows, which the estimate does not see. Adaptive execution measures each shuffle stage and
      broadcasts a side only when it is under :data:`RUNTIME_BROADCAST_BYTES`, otherwise keeping
      the sort-merge join (and splitting skewed partitions, even where a report's grouping by
      the same key then needs another shuffle: one product can hold a tenth of all trades).
    - A catalog object that repeats a key is read with the key's last value, as JSON readers do.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", str(RUNTIME_BROADCAST_BYTES))
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir`` from the session. When it is unset and the master is local,
    a new temporary folder is created and registered as the checkpoint folder; on a cluster the
    setting is required, because a machine-local folder would not survive an executor loss.
    """
    conf = spark.sparkContext.getConf()
    base = conf.get("spark.checkpoint.dir", None)
    if base:
        return base.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        base = tempfile.mkdtemp(prefix="cellarbook-")
        spark.sparkContext.setCheckpointDir(base)
        return base
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder under the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/cellarbook/{job}/{uuid.uuid4().hex}"


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once as Parquet in the shared folder and read back.

    The result has no lineage to recompute and survives the loss of any executor.
    """
    path = run_dir(df.sparkSession, job)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
