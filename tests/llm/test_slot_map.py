"""Growing tables keep most of their records where they are. All texts are made up for the test."""

from __future__ import annotations

from pyspark.sql import functions as F

from farelab.llm.slots import load_map, shard_records


def test_more_rows_move_few_slots(spark, tmp_path):
    folder = str(tmp_path / "map")
    records = spark.range(20_200).select(F.col("id").alias("doc_id"), F.repeat(F.lit("x"), (F.col("id") % 90).cast("int")).alias("text"))
    first = shard_records(records.where("doc_id < 20000"), folder, 8, 1000).toPandas().set_index("doc_id")
    second = shard_records(records, folder, 8, 1000).toPandas().set_index("doc_id")
    maps = [dict(map(tuple, load_map(spark, folder, version).collect())) for version in (1, 2)]
    moved = [slot for slot in maps[0] if maps[0][slot] != maps[1][slot]]
    assert len(moved) <= 20
    for table, placed in ((first, maps[0]), (second, maps[1])):
        assert (table["virtual_slot"].map(placed) == table["shard"]).all()
        assert table.groupby("shard")["size"].sum().max() <= 1.02 * table["size"].sum() / 8
        assert all(sorted(own) == list(range(len(own))) for _, own in table.groupby("shard")["slot"])
    assert (first["shard"] != second["shard"].loc[first.index]).mean() < 0.03
