"""Session settings and the shared folder that holds lineage cuts and outputs."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings a fleetlife job expects.  AQE re-plans joins from runtime sizes and
# splits skewed shuffle partitions; the UI stays off for batch runs.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Streams keep the readings of all engines as state: on disk, not in memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "fleetlife", extra: dict | None = None) -> SparkSession:
    """A session with the recommended settings (used by tests and local runs)."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster it must be set by the deployment.  In local mode, when it is
    unset, a fresh folder is created so that tests and laptops work.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running fleetlife jobs")
    root = tempfile.mkdtemp(prefix="fleetlife-ckpt-")
    sc.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared checkpoint folder."""
    return os.path.join(checkpoint_root(spark), "fleetlife", job, uuid.uuid4().hex)


def lasting_dir(spark: SparkSession, job: str, tables_dir: str) -> str:
    """The folder that keeps the outputs of ``job`` over ``tables_dir`` from run to run."""
    source = hashlib.sha256(os.path.normpath(tables_dir).encode()).hexdigest()[:16]
    return os.path.join(checkpoint_root(spark), "fleetlife", job, source)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a Parquet table in the shared checkpoint folder and
    read it back.

    The plan runs once, the table survives executor loss, and later passes read
    compressed columns with statistics instead of recomputing the lineage.  It is removed
    when the session's JVM ends.
    """
    path = os.path.join(checkpoint_root(df.sparkSession), "fleetlife", "cuts", uuid.uuid4().hex)
    df.write.parquet(path)
    made = df.sparkSession._jvm.org.apache.hadoop.fs.Path(path)
    made.getFileSystem(df.sparkSession._jsc.hadoopConfiguration()).deleteOnExit(made)
    return df.sparkSession.read.parquet(path)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``{tables_dir}/{name}.parquet``."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))
