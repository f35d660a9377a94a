"""Spark session settings and the shared working folder of a job."""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on: ANSI semantics, UTC wall clock, adaptive
# execution (partition coalescing, skew-join splitting, runtime broadcast),
# and removal of checkpoint files once nothing refers to them.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app_name: str = "basketlens",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    On a cluster, size ``spark.sql.shuffle.partitions`` so one shuffle
    partition holds roughly 128-256 MB; AQE then coalesces small ones.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints, stores and job outputs.

    It is the session's ``spark.checkpoint.dir``. Only a local session with
    no such setting gets a fresh temporary folder, which is then recorded as
    its checkpoint folder so later calls agree.
    """
    sc = spark.sparkContext
    conf_dir = sc.getConf().get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a shared folder on a cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="basketlens-"))
    return sc.getCheckpointDir().rstrip("/")


def source_state(spark: SparkSession, source_dir: str) -> str:
    """Names, sizes and change times of the shop tables' files, as one digest."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(source_dir)
    system = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found, files = [], system.listFiles(path, True)
    while files.hasNext():
        file = files.next()
        if "/shop_" in (name := file.getPath().toString()):
            found.append(f"{name} {file.getLen()} {file.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(found)).encode("utf-8")).hexdigest()


def stream_dir(spark: SparkSession, kind: str, source_dir: str) -> str:
    """A folder under the shared folder for a stream over one source folder. Files
    that arrive there later belong to the same stream and continue its checkpoint."""
    digest = hashlib.sha1(source_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{shared_dir(spark)}/{kind}-{digest}"


def scoped_dir(spark: SparkSession, kind: str, source_dir: str) -> str:
    """A folder under the shared folder, named for ``kind``, one source folder
    and the state of its files, so that changed data gets new results."""
    state = f"{source_dir.rstrip('/')}\n{source_state(spark, source_dir)}"
    digest = hashlib.sha1(state.encode("utf-8")).hexdigest()[:12]
    return f"{shared_dir(spark)}/{kind}-{digest}"
