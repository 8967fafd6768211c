"""Spark session settings and the shared work folder.

Jobs never pick a machine-local folder on a cluster: intermediate tables,
checkpoints and exported reports go under the folder the cluster names in
``spark.checkpoint.dir``.  Only a local session without that setting (tests,
a laptop) gets a fresh folder of its own.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "kestrel", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job output.

    Read from ``spark.checkpoint.dir``.  When the setting is absent and the
    session runs in local mode, a fresh folder is created and registered;
    on a cluster a missing setting is an error rather than a silent
    fallback to a node-local disk.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if path:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(path)
        return _strip_scheme(sc.getCheckpointDir() or path)
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    path = tempfile.mkdtemp(prefix="kestrel-")
    sc.setCheckpointDir(path)
    spark.conf.set("spark.checkpoint.dir", path)
    return path


def _strip_scheme(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique output folder for one run of ``job`` in the shared folder."""
    base = shared_dir(spark)
    path = os.path.join(base, "runs", f"{job}-{uuid.uuid4().hex[:12]}")
    return path


def checkpoint(df, eager: bool = True):
    """Cut lineage by writing to the reliable checkpoint folder."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=eager)


def model_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Where the model ``name`` trained on the tables in ``data_dir`` is kept.

    The folder is the same for every session with the same
    ``spark.checkpoint.dir``.  Its name follows the tables' names, sizes and
    times, so changed tables never meet an old model.
    """
    base = shared_dir(spark)
    base = _strip_scheme(spark.conf.get("spark.checkpoint.dir", None) or base)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(data_dir)
    tables = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
    version = sorted(f"{t.getPath().getName()} {t.getLen()} {t.getModificationTime()}" for t in tables)
    digest = hashlib.sha1("\n".join([data_dir.rstrip("/"), *version]).encode()).hexdigest()[:12]
    return os.path.join(base, "models", f"{name}-{digest}")


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on the cluster file system."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)
