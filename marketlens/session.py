"""Session helpers: recommended settings and the shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

#: Settings every job relies on. UTC makes timestamp parsing and formatting
#: independent of the host; AQE re-plans shuffles from runtime sizes and splits
#: skewed join partitions; the RocksDB state store keeps the bar stream's open
#: windows off the JVM heap, with changelog checkpoints so each micro-batch
#: uploads only its changes.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "marketlens",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or fetch a session with :data:`RECOMMENDED_CONF` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    It is read from the session (``spark.checkpoint.dir`` or the context's
    checkpoint directory). Jobs that cut lineage or keep stream progress need
    it, so a missing setting is an error rather than a silent local folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    try:
        sc = spark.sparkContext
    except Exception:
        sc = None  # Spark Connect: the server applies spark.checkpoint.dir itself
    if sc is not None:
        if sc.getCheckpointDir():
            path = sc.getCheckpointDir()
        elif path:
            sc.setCheckpointDir(path)
            path = sc.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every "
            "executor can reach")
    return path


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder's path for one run of ``job``, under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{job}-{uuid.uuid4().hex}"
