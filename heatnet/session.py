"""Session helpers: a sensible local session and the shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int | str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session configured like the cluster jobs expect (UTC, AQE on, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("heatnet")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    The cluster names it in ``spark.checkpoint.dir``; the SparkContext's own
    checkpoint folder is used when that is already set.  Only a local master
    may fall back to a private temporary folder, because there the driver and
    the executors share one machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="heatnet-ckpt-", dir="/tmp")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder name under the shared checkpoint root for one run."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/heatnet/{name}-{uuid.uuid4().hex[:12]}"


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, through the Hadoop file system of the session."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def folder_state(spark: SparkSession, folder: str) -> tuple:
    """Names, times and sizes of what lies in ``folder``: differs once a table there was replaced or added to."""
    hpath, fs = _fs(spark, folder)
    return tuple(sorted((st.getPath().getName(), st.getModificationTime(), st.getLen()) for st in fs.listStatus(hpath)))


COMMIT_MARKER = "_COMMITTED"


def commit(spark: SparkSession, folder: str) -> None:
    """Mark a fully written version folder as visible to readers."""
    hpath, fs = _fs(spark, folder.rstrip("/") + "/" + COMMIT_MARKER)
    fs.create(hpath, True).close()


def latest_committed(spark: SparkSession, root: str) -> str | None:
    """The newest version folder under ``root`` that carries a commit marker.

    Version folders are named so that their names sort by time; a version
    that was being written when a job stopped has no marker and is ignored,
    so readers always see one whole version and never a mix of two.
    """
    hroot, fs = _fs(spark, root)
    if not fs.exists(hroot):
        return None
    names = sorted(
        (st.getPath().getName() for st in fs.listStatus(hroot) if st.isDirectory()),
        reverse=True,
    )
    for name in names:
        folder = root.rstrip("/") + "/" + name
        marker, _ = _fs(spark, folder + "/" + COMMIT_MARKER)
        if fs.exists(marker):
            return folder
    return None


def new_version_name() -> str:
    """A folder name that sorts after every earlier one."""
    import time

    return f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
