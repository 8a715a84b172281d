"""Where jobs keep what they write: models, curated tables, stream state.

The root is the shared folder named by `spark.checkpoint.dir`; when a session
has none, it falls back to a folder inside the session's warehouse. Each data
folder gets its own sub-folder, so models trained on one dataset are never
used for another. Jobs write each run's output into a new folder and never
delete what an earlier run wrote.
"""

from __future__ import annotations

import hashlib
import os
import time
import uuid

from pyspark.sql import SparkSession

from farelab import __version__

# One workspace per package version, so saved models and stream state are
# never picked up by a version that computes them differently.
_ROOT_NAME = f"farelab-{__version__}"


def _session_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make `DataFrame.checkpoint()` usable: keep the cluster's checkpoint
    folder when one is set, else point the context at the workspace root."""
    root = _session_root(spark)
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root + "/rdd")
    return root


def dataset_tag(data_dir: str) -> str:
    path = data_dir.rstrip("/")
    digest = hashlib.md5(path.encode("utf-8")).hexdigest()[:10]
    return f"{os.path.basename(path) or 'data'}-{digest}"


def work_dir(spark: SparkSession, data_dir: str) -> str:
    """The folder of one dataset's derived tables and models."""
    return f"{ensure_checkpoint_dir(spark)}/{_ROOT_NAME}/{dataset_tag(data_dir)}"


def fresh_dir(spark: SparkSession, data_dir: str, kind: str) -> str:
    """A new, unused folder for one run's output; earlier runs' folders are kept."""
    return f"{work_dir(spark, data_dir)}/runs/{kind}/{run_id()}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Paths matching a glob pattern on the file system Spark writes to, sorted."""
    fs, hpath = _fs(spark, pattern)
    found = fs.globStatus(hpath)
    return sorted(str(s.getPath().toString()) for s in (found or []))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file (it must not exist yet)."""
    fs, hpath = _fs(spark, path)
    fs.create(hpath, False).close()


def run_id() -> str:
    """A new id that sorts by start time."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the file system Spark writes to."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def files_version(spark: SparkSession, files: list[str]) -> str:
    """A text that changes when any of these files does: their names, sizes and times of change."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    lines = []
    for file in sorted(files):
        path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(file))
        status = path.getFileSystem(conf).getFileStatus(path)
        lines.append(f"{file} {status.getLen()} {status.getModificationTime()}")
    return "\n".join(lines)
