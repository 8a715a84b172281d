"""Derived tables that are written once and reused until the files they come from change."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame

from farelab.sources.catalog import materialize
from farelab.sources.workspace import files_version, glob_paths, run_id, touch


def written_once(rows: DataFrame, root: str) -> DataFrame:
    """The same rows, written under `root` unless an earlier run already did so from the same files.

    The names, sizes and times of change of all files that `rows` reads, and
    its columns, decide whether an earlier result still holds. `root` must
    stand for one way to compute the rows. A write that was interrupted is
    never read; two runs may write the same rows at the same time.
    """
    source = f"{rows.schema.simpleString()}\n{files_version(rows.sparkSession, rows.inputFiles())}"
    place = f"{root}/{hashlib.sha256(source.encode('utf-8')).hexdigest()[:16]}"
    spark = rows.sparkSession
    done = glob_paths(spark, f"{place}/*/_READY")
    if not done:
        attempt = f"{place}/{run_id()}"
        materialize(rows, f"{attempt}/rows")
        touch(spark, f"{attempt}/_READY")
        done = glob_paths(spark, f"{place}/*/_READY")
    return spark.read.schema(rows.schema).parquet(f"{done[0].rsplit('/', 1)[0]}/rows")
