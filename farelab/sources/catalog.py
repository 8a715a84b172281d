"""Named tables in the session catalog.

Raw files are registered in place as external tables, so SQL users and
`ANALYZE TABLE` see them by name; dropping such a table never removes its
files.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from farelab.sources.workspace import files_version

PREFIX = "farelab"
#: Table property that tells which files the entry's statistics are of.
_ANALYZED = f"{PREFIX}.analyzed_files"


def _ident(text: str) -> str:
    return re.sub(r"[^0-9a-zA-Z_]", "_", text)


def table_name(name: str, tag: str) -> str:
    """A table name unique to one dataset, in the session's current database."""
    return f"{PREFIX}_{_ident(name)}_{_ident(tag)}"


def _plain_path(path: str) -> str:
    """A path without the scheme of local files, so that both ways to write it are equal."""
    return re.sub("^file:/*", "/", path).rstrip("/")


def register_external_table(
    spark: SparkSession, name: str, path: str, fmt: str = "parquet", schema: T.StructType | None = None
) -> str:
    """Register files at `path` as table `name` (replacing an entry for another path).

    The table is external: dropping or replacing the entry leaves the files.
    An entry for the same path stays, and so do the statistics kept with it.
    Without a `schema` the columns are read from the files, so there must be one.
    """
    if spark.catalog.tableExists(name):
        entry = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()}
        if _plain_path(entry.get("Location", "")) == _plain_path(path):
            spark.catalog.refreshTable(name)
            return name
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema) if schema else ""
    spark.sql(f"CREATE TABLE {name} {columns and f'({columns})'} USING {fmt} LOCATION '{path}'")
    return name


def register_view(spark: SparkSession, name: str, query: str) -> str:
    """Register a query as view `name` (replacing a view, or an entry for files, which stay)."""
    if spark.catalog.tableExists(name) and spark.catalog.getTable(name).tableType == "EXTERNAL":
        spark.sql(f"DROP TABLE {name}")
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")
    return name


def analyze_table(spark: SparkSession, name: str) -> None:
    """Compute table and column statistics and store them with the catalog entry."""
    spark.sql(f"ANALYZE TABLE {name} COMPUTE STATISTICS FOR ALL COLUMNS")


def analyze_changed_table(spark: SparkSession, name: str) -> None:
    """Like `analyze_table`, but only if the entry has no statistics of the table's present files."""
    files = files_version(spark, spark.table(name).inputFiles())
    version = hashlib.sha256(files.encode("utf-8")).hexdigest()
    properties = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}
    if properties.get(_ANALYZED) != version:
        analyze_table(spark, name)
        spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ('{_ANALYZED}' = '{version}')")


def materialize(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write `df` as Parquet at the new path `path` and read it back.

    Later steps then read finished files instead of recomputing the plan, and
    a lost executor costs a re-read, not a re-run of everything upstream. The
    path must not exist yet: nothing is overwritten.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def insert_rows(df: DataFrame, name: str, partition_by: list[str] | None = None) -> None:
    """Append `df` to table `name` by column position, creating the table first.

    A rerun appends again; for re-runnable loads prefer a new folder per run
    (`materialize`) or `farelab.operators.merge.merge_by_key` (keyed upsert).
    """
    spark = df.sparkSession
    if not spark.catalog.tableExists(name):
        writer = df.limit(0).write.format("parquet")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.saveAsTable(name)
    df.write.insertInto(name)


def query_rows(spark: SparkSession, sql: str, needed: list[str] | None = None) -> DataFrame:
    """Rows of a SQL query over named tables, without rows holding a null or NaN.

    The way training rows are pulled from curated tables with plain SQL. Only
    the `needed` columns, by default all, must have a value.
    """
    return spark.sql(sql).na.drop(subset=needed)
