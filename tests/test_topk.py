from pyspark.sql import functions as F

from farelab.operators.topk import first_n_per_group


def test_first_n_matches_brute_force_under_skew(spark):
    # Made-up rows: 90% in one hot group, the rest over seven small groups.
    rows = [(("hot" if i % 10 else f"g{i % 7}"), (i * 7919) % 10007, i) for i in range(6000)]
    rows += rows[:300]  # repeated copies of some rows
    df = spark.createDataFrame(rows, "grp string, t long, id long").repartition(50)
    out = first_n_per_group(df, F.col("grp"), ["t", "id"], 37, fan_in=8).collect()
    expect = {}
    for g, t, i in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        expect.setdefault(g, []).append((t, i))
    got = {}
    for r in sorted(out, key=lambda r: (r["grp"], r["place"])):
        got.setdefault(r["grp"], []).append((r["t"], r["id"]))
    assert got == {g: v[:37] for g, v in expect.items()}
    assert all(r["place"] <= 37 for r in out)
