import datetime as dt


def _write(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text, encoding="utf-8")


def test_insert_rows_appends_by_position(spark):
    from farelab.sources.catalog import insert_rows, query_rows

    spark.sql("CREATE DATABASE IF NOT EXISTS farelab_test")
    name = "farelab_test.appended"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    df = spark.createDataFrame([(1, 2.0), (2, None)], "k bigint, v double")
    insert_rows(df, name)
    insert_rows(df.select("k", "v"), name)
    assert spark.table(name).count() == 4
    assert query_rows(spark, f"SELECT k, v FROM {name}").count() == 2


def test_questions_frame_binds_time_parts_by_name(spark):
    from farelab.plans.models import questions_frame

    q = questions_frame(spark, [(1, 600, "uberX", 1.2, 10.6, 10, 2, 33)], "uber").first()
    assert (q["hour"], q["minute"], q["second"]) == (10, 2, 33)
