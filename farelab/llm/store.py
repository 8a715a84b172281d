"""Intermediate tables in the folder that the whole cluster shares.

Writing a result once and reading it back cuts its lineage: later steps, and
tasks repeated after a lost executor, start from the written files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelab.sources.workspace import ensure_checkpoint_dir, run_id


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder that no earlier run has used."""
    return f"{ensure_checkpoint_dir(spark)}/corpus/{name}/{run_id()}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
