"""Session settings and shared working folders.

Jobs that must cut lineage or write intermediate stages put them under the checkpoint folder the
cluster names in ``spark.checkpoint.dir``. On a local session without that setting a fresh
temporary folder is used, which is only sensible for tests and single-machine runs.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.ui.enabled": "false",
}


# Starting point for a large cluster: many initial shuffle partitions that adaptive execution
# coalesces to ~256 MB each at run time, skewed partitions split, 256 MB input splits, and
# broadcasts only for sides Spark measures below 64 MB (the library's own broadcast hints are
# all behind size checks or proven bounds).
CLUSTER_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def session_conf(master: str, shuffle_partitions: int | None = None) -> dict[str, str]:
    """Settings for ``master``: those for a large cluster unless it is this machine."""
    local = master.startswith("local") and not master.startswith("local-cluster")
    conf = RECOMMENDED_CONF | ({"spark.sql.shuffle.partitions": "8"} if local else CLUSTER_CONF)
    return conf | ({"spark.sql.shuffle.partitions": str(shuffle_partitions)} if shuffle_partitions else {})


def build_session(master: str = "local[*]", shuffle_partitions: int | None = None, app_name: str = "tripspark",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = session_conf(master, shuffle_partitions) | (extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting a temporary one only on a local session."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tripspark-ckpt-"))
    return sc.getCheckpointDir()


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run of one job."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"


def stored(df, purpose: str):
    """``df`` written to a fresh work folder and read back, so that later steps never compute it again."""
    path = work_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, through Hadoop's file system so any store works."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(conf).exists(jpath)


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Files and folders that match a glob pattern, sorted; one listing on any store."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    jpath = jvm.org.apache.hadoop.fs.Path(pattern)
    return sorted(st.getPath().toString() for st in jpath.getFileSystem(conf).globStatus(jpath) or [])


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a table is stored as a folder of part files rather than one file."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return bool(jpath.getFileSystem(conf).getFileStatus(jpath).isDirectory())


def table_path(data_dir: str, name: str) -> str:
    """Location of a named table inside a data folder."""
    return os.path.join(data_dir, f"{name}.parquet") if "://" not in data_dir else f"{data_dir.rstrip('/')}/{name}.parquet"


def broadcast_if_small(df, max_rows: int):
    """Hint a broadcast only after checking that ``df`` has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows; a larger side is left to the planner, which
    then shuffles both sides.
    """
    from pyspark.sql import functions as F

    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df
