"""Column statistics kept per input file, so that a new file costs a scan of that file only.

Each file's counts, ranges and distinct-value sketches are stored once and
merged for the whole table whenever they are asked for. A file that changed is
scanned anew, and one that is gone no longer counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelab.sources.workspace import files_version, glob_paths, run_id

_NUMERIC = ("bigint", "int", "double", "float", "smallint", "tinyint")
_STORED = (
    "file string, version string, position int, column_name string, data_type string, row_count bigint, "
    "null_count bigint, sketch binary, min_value double, max_value double, max_length int"
)


def _one_notation(file: str) -> Column:
    """A file's address, with local ones always written with three slashes."""
    return F.regexp_replace(file, "^file:/*", "file:///")


def distinct_sketch(c: Column, kind: str, lg_k: int = 14) -> Column:
    """A DataSketches HLL sketch of a column's distinct non-null values.

    With lg_k = 14 the relative standard error is about 0.8%. The sketch
    buffer is a compact object updated in constant time per row, and the
    per-task sketches merge into one, so the shuffle is a few KB per task
    whatever the table size. Doubles are counted by their text form, with
    NaN as one value and -0.0 equal to 0.0.
    """
    if kind in ("double", "float"):
        c = (c + F.lit(0.0)).cast("string")
    elif kind not in ("bigint", "int"):
        c = F.concat(F.lit("="), c.cast("string"))  # a sketch skips empty text
    return F.hll_sketch_agg(c, lg_k)


def file_statistics(df: DataFrame) -> DataFrame:
    """One row per input file and column: rows, nulls, distinct sketch, range and text length."""
    aggs, structs = [F.count(F.lit(1)).alias("rows")], []
    for i, field in enumerate(df.schema.fields):
        c, kind = F.col(f"`{field.name}`"), field.dataType.simpleString()
        number = c.cast("double") if kind in _NUMERIC else F.lit(None).cast("double")
        length = F.lit(None).cast("int") if kind in _NUMERIC else F.length(c.cast("string"))
        stats = {
            "null_count": F.count_if(c.isNull()),
            "sketch": distinct_sketch(c, kind),
            "min_value": F.min(number),
            "max_value": F.max(number),
            "max_length": F.max(length),
        }
        aggs += [v.alias(f"{k}{i}") for k, v in stats.items()]
        named = [F.lit(i).alias("position"), F.lit(field.name).alias("column_name"), F.lit(kind).alias("data_type")]
        structs.append(F.struct(*named, F.col("rows").alias("row_count"), *[F.col(f"{k}{i}").alias(k) for k in stats]))
    per_file = df.groupBy(_one_notation("_metadata.file_path").alias("file")).agg(*aggs)
    return per_file.select("file", F.inline(F.array(*structs)))


def column_profile(df: DataFrame, root: str) -> DataFrame:
    """Rows, nulls, distinct values, range and text length of every column of a table of files.

    Statistics of files are stored under `root`, which must stand for one
    table. Distinct counts are estimates. A table without rows has no profile
    but its column names, with counts of 0.
    """
    spark = df.sparkSession
    present = [(file, files_version(spark, [file])) for file in df.inputFiles()]
    files = spark.createDataFrame(present, "file string, version string").withColumn("file", _one_notation("file"))

    def stored() -> DataFrame:
        runs = [p.rsplit("/", 1)[0] for p in glob_paths(spark, f"{root}/*/_SUCCESS")]
        return spark.read.schema(_STORED).parquet(*runs) if runs else spark.createDataFrame([], _STORED)

    known = {r["version"] for r in stored().select("version").distinct().collect()}  # one short row per file
    new = [file for file, version in present if version not in known]
    if new:
        fresh = file_statistics(spark.read.schema(df.schema).parquet(*new)).join(F.broadcast(files), "file")
        fresh.select(*[c.split()[0] for c in _STORED.split(", ")]).write.parquet(f"{root}/{run_id()}")
    columns = [(i, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    listed = spark.createDataFrame(columns, "position int, column_name string, data_type string")
    merged = (
        stored()
        .join(F.broadcast(files), ["file", "version"], "left_semi")
        .dropDuplicates(["version", "column_name"])  # runs side by side may store a file twice
        .groupBy("column_name", "data_type")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("null_count").alias("null_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_count"),
            F.min("min_value").alias("min_value"),
            F.max("max_value").alias("max_value"),
            F.max("max_length").alias("max_length"),
        )
    )
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("row_count", "null_count", "distinct_count")]
    rows = listed.join(merged, ["column_name", "data_type"], "left").orderBy("position")
    return rows.select("column_name", "data_type", *counts, "min_value", "max_value", "max_length")
