"""Spark session defaults and shared-storage helpers.

Every job in this package is a lazy DataFrame plan; the session settings below
are the ones the plans are tuned for (AQE on, UTC time, ANSI arithmetic).
Intermediate results that must survive executor loss are written under the
checkpoint directory named by the cluster in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    # Streaming state of all titles stays on disk instead of in executor memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "starmart", conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with this package's defaults.

    On a cluster pass no master and let spark-submit decide; for local runs pass
    ``local[N]``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the reliable checkpoint directory, setting one only when unset.

    A cluster must name a shared folder in ``spark.checkpoint.dir``; only a
    local session falls back to a fresh private folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="starmart-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def work_root(spark: SparkSession, job: str) -> str:
    """A fresh folder for a job's written outputs, beside the checkpoint data.

    Each call gets its own folder, so reruns never clear earlier output. The folder keeps the scheme of the
    checkpoint folder, as another filesystem may be the default one. Spark makes it when it first writes there.
    """
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/work/{job}-{uuid.uuid4().hex[:12]}"


def shuffled(df: DataFrame) -> DataFrame:
    """``df`` for a join that deals out both of its sides by key, for tables that grow with the catalogue.

    Spark judges a table by the size of its files. Compressed ids take a small part of the memory they need, so Spark would
    send tables of many times its broadcast limit through the driver to every executor.
    """
    return df.hint("merge")


def stored(df: DataFrame, name: str = "step") -> DataFrame:
    """``df`` written to the shared folder and read back.

    Like a checkpoint this cuts the lineage, but Spark also learns the true size. A checkpoint keeps the estimate of its
    plan, which loops of joins multiply in every round until planning takes longer than the work. A join of the
    result has a shuffle of its own, so a hot key can be split.
    """
    path = work_root(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
