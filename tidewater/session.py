"""Session settings the jobs rely on.

All event times are UTC instants, so the session time zone is pinned to UTC.
Adaptive query execution is switched on: it coalesces small shuffle partitions,
splits skewed join partitions, and turns a shuffle join into a broadcast join
only after it has measured the smaller side at run time.  That runtime
measurement is the size check behind every join in this library; no code path
broadcasts a table whose size grows with the data without it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# SQL settings that can be changed on a live session.
RUNTIME_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings above to an existing session."""
    for key, value in RUNTIME_CONF.items():
        spark.conf.set(key, value)
    return spark


def build_session(
    master: str = "local[*]",
    app_name: str = "tidewater",
    shuffle_partitions: int = 8,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the library's settings.

    On a cluster the submitter supplies master and resources; this helper is
    for local runs and tests.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
    )
    for key, value in RUNTIME_CONF.items():
        builder = builder.config(key, value)
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    return configure(spark)


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, if any.

    Reads ``spark.checkpoint.dir`` from the session, falling back to the
    directory already set on the SparkContext.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    return jdir.get() if jdir.isDefined() else None


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the configured checkpoint folder; set ``fallback`` only when none is set."""
    current = checkpoint_dir(spark)
    if current:
        sc_dir = spark.sparkContext._jsc.sc().getCheckpointDir()
        if not sc_dir.isDefined():
            spark.sparkContext.setCheckpointDir(current)
        return current
    spark.sparkContext.setCheckpointDir(fallback)
    spark.conf.set("spark.checkpoint.dir", fallback)
    return fallback


def new_folder(spark: SparkSession, label: str) -> str:
    """Path of a new folder in the shared checkpoint folder that every executor can reach.

    Only a local session may run without ``spark.checkpoint.dir``; it gets a temporary folder.
    """
    if not checkpoint_dir(spark):
        master = spark.sparkContext.master
        if not master.startswith("local") or master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        ensure_checkpoint_dir(spark, tempfile.mkdtemp(prefix="tidewater-"))
    return f"{checkpoint_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Fix a DataFrame's rows once so that later branches read the same copy.

    Uses a reliable checkpoint in the session's checkpoint folder, which also
    cuts the lineage.  A session without a checkpoint folder gets a persisted
    copy instead (memory, spilling to disk): a lost block is recomputed from
    the same shuffle output, so the rows stay the same.
    """
    if checkpoint_dir(df.sparkSession):
        jdir = df.sparkSession.sparkContext._jsc.sc().getCheckpointDir()
        if not jdir.isDefined():
            df.sparkSession.sparkContext.setCheckpointDir(checkpoint_dir(df.sparkSession))
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)
