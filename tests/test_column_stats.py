"""Statistics of a table's files are stored and merged; only new files are scanned."""

from __future__ import annotations

from farelab.sources.column_stats import column_profile
from farelab.sources.workspace import glob_paths


def test_only_new_files_are_scanned(spark, tmp_path):
    source, root = str(tmp_path / "table"), str(tmp_path / "stats")
    rows = "CASE WHEN id % 3 > 0 THEN id END AS n, CASE WHEN id = 4 THEN double('NaN') ELSE id / 2 END AS x, repeat('é', int(id)) AS t"
    spark.range(6).selectExpr(*rows.split(", ", 2)).coalesce(1).write.parquet(source)

    def profile():
        return [tuple(r) for r in column_profile(spark.read.parquet(source), root).collect()]

    first = profile()
    assert first[0] == ("n", "bigint", 6, 2, 4, 1.0, 5.0, None)
    assert first[1][:6] == ("x", "double", 6, 0, 6, 0.0) and first[1][6] != first[1][6]
    assert first[2] == ("t", "string", 6, 0, 6, None, None, 5)
    assert [r[:6] for r in profile()] == [r[:6] for r in first]
    assert len(glob_paths(spark, f"{root}/*/_SUCCESS")) == 1
    spark.range(5, 9).selectExpr(*rows.split(", ", 2)).coalesce(1).write.mode("append").parquet(source)
    assert profile()[0] == ("n", "bigint", 10, 3, 6, 1.0, 8.0, None)
    stored = [spark.read.parquet(p.rsplit("/", 1)[0]).select("file").distinct().count() for p in glob_paths(spark, f"{root}/*/_SUCCESS")]
    assert stored == [1, 1]


def test_a_table_without_rows(spark, tmp_path):
    spark.range(0).write.parquet(str(tmp_path / "none"))
    (row,) = column_profile(spark.read.parquet(str(tmp_path / "none")), str(tmp_path / "stats")).collect()
    assert tuple(row) == ("id", "bigint", 0, 0, 0, None, None, None)
