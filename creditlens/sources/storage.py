"""File-system steps through Hadoop's FileSystem API, so that paths may live on
any store Spark reads (local, HDFS, object stores), plus the scratch root.

Only metadata passes through the driver here: listings and renames, never rows.
"""

from __future__ import annotations

import fnmatch
import tempfile
import uuid

from pyspark.sql import SparkSession


def _jvm(spark: SparkSession):
    return spark.sparkContext._jvm


def _fs_and_path(spark: SparkSession, path: str):
    jvm = _jvm(spark)
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs_and_path(spark, path)
    fs.mkdirs(p)


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    """Rename ``src`` to ``dst`` (atomic for directories on HDFS and local disks)."""
    fs, s = _fs_and_path(spark, src)
    _, d = _fs_and_path(spark, dst)
    parent = d.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    return bool(fs.rename(s, d))


def delete_own(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller created earlier in the same run."""
    fs, p = _fs_and_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def list_files(spark: SparkSession, root: str, pattern: str = "*", recursive: bool = True) -> list[str]:
    """Full paths of the data files under ``root`` whose name matches ``pattern``.

    Hidden entries (names starting with ``_`` or ``.``) are skipped, as Spark's
    own readers skip them.
    """
    fs, p = _fs_and_path(spark, root)
    out: list[str] = []
    stack = [p]
    while stack:
        for st in fs.listStatus(stack.pop()):
            name = st.getPath().getName()
            if name.startswith("_") or name.startswith("."):
                continue
            if st.isDirectory():
                if recursive:
                    stack.append(st.getPath())
            elif fnmatch.fnmatch(name, pattern):
                out.append(st.getPath().toString())
    return sorted(out)


def list_dirs(spark: SparkSession, root: str) -> list[str]:
    """Names of the visible sub-folders directly under ``root``."""
    fs, p = _fs_and_path(spark, root)
    if not fs.exists(p):
        return []
    return sorted(
        st.getPath().getName()
        for st in fs.listStatus(p)
        if st.isDirectory() and not st.getPath().getName().startswith(("_", "."))
    )


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared work folder: the session's checkpoint directory.

    Spark's ``spark.checkpoint.dir`` (or a directory set on the context) names a
    folder every executor can reach.  Only when neither is set and the session
    runs in local mode, as in tests, a fresh temporary folder is created and set
    as checkpoint directory; on a cluster an unset directory is an error, since
    a folder local to one machine is not shared.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="run-")
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared root for one run's outputs."""
    return f"{shared_root(spark)}/creditlens/{purpose}-{uuid.uuid4().hex[:12]}"
