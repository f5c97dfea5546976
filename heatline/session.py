"""Session settings and the shared work folder.

Jobs that write (streams, snapshots, exports) put their output under the folder
the cluster names in ``spark.checkpoint.dir``.  Only where that setting is
missing, as in a local test session, a fresh local folder is created and set.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings a deployment should carry: adaptive execution re-plans joins from
# measured sizes (a join side is broadcast only when its materialised size is
# under the threshold), splits skewed shuffle partitions and coalesces small ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32MB",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def local_session(
    app: str = "heatline",
    cores: str = "*",
    shuffle_partitions: int = 8,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """A local session for tests and single-machine runs, with the UI off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for key, value in {**RECOMMENDED_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir``; when unset, a new local folder is
    created and registered for a local session; on a cluster this is an error.
    """
    current = spark.conf.get(CHECKPOINT_CONF, None)
    if not current:
        current = spark.sparkContext._jsc.sc().getCheckpointDir()
        current = current.get() if current.isDefined() else None
    if not current and not spark.sparkContext.master.startswith("local["):
        raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
    if not current:
        current = tempfile.mkdtemp(prefix="heatline-")
        spark.conf.set(CHECKPOINT_CONF, current)
        spark.sparkContext.setCheckpointDir(current)
    return current.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/{job}-{uuid.uuid4().hex[:12]}"


def written_once(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read from there.

    For a narrow input that a job reads in several branches: Spark would compute
    it for each of them.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint()
