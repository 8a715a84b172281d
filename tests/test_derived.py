"""Derived tables are written once for the same input files, and anew when these change."""

from __future__ import annotations

import logging
import os
import shutil

from pyspark.sql import functions as F

from farelab.ml import settings as cfg
from farelab.ml.training import train_fare_model
from farelab.plans import models, trips
from farelab.sources.derived import written_once
from farelab.sources.workspace import fresh_dir, glob_paths, work_dir


def test_rows_are_written_anew_only_when_their_files_change(spark, tmp_path):
    source, root = str(tmp_path / "source"), str(tmp_path / "derived")
    spark.range(5).write.parquet(source)

    def doubled():
        return written_once(spark.read.parquet(source).select((F.col("id") * 2).alias("x")), root)

    assert sorted(r.x for r in doubled().collect()) == [0, 2, 4, 6, 8]
    first = doubled().inputFiles()
    assert first == doubled().inputFiles() and all("derived" in f for f in first)
    spark.range(5, 7).write.mode("append").parquet(source)
    assert sorted(r.x for r in doubled().collect()) == [0, 2, 4, 6, 8, 10, 12]
    assert len(glob_paths(spark, f"{root}/*/*/_READY")) == 2


def test_an_interrupted_write_is_not_read(spark, tmp_path):
    source, root = str(tmp_path / "source"), str(tmp_path / "derived")
    spark.range(3).write.parquet(source)
    rows = spark.read.parquet(source)
    written_once(rows, root)
    [ready] = glob_paths(spark, f"{root}/*/*/_READY")
    os.remove(ready.removeprefix("file:"))
    assert written_once(rows, root).count() == 3
    assert len(glob_paths(spark, f"{root}/*/*")) == 2


def test_feature_jobs_share_one_scan_of_the_trips(spark, sf0001, tmp_path):
    shutil.copytree(sf0001, tmp_path / "data", ignore=lambda _, names: [n for n in names if not n.startswith(("taxi", "fare"))])
    data = str(tmp_path / "data")
    same = models.saved_taxi_training_set(spark, data)
    assert sorted(same.collect()) == sorted(trips.taxi_training_set(spark, data).collect())
    for job in (models.one_hot_encode, models.assemble_taxi_features):
        files = job(spark, data).inputFiles()
        assert files and not any("taxi_trips" in f for f in files)
    models.fit_ridge_taxi(spark, data)
    models.evaluate_fare_predictions(spark, data)
    assert len(glob_paths(spark, f"{work_dir(spark, data)}/taxi-training-set/*/*")) == 1


def test_folds_without_rows_are_reported(spark, sf0001, caplog):
    few = trips.taxi_training_set(spark, sf0001).orderBy("trip_id").limit(6)
    with caplog.at_level(logging.WARNING, logger="farelab"):
        train_fare_model(spark, few, cfg.TAXI, fresh_dir(spark, sf0001, "few-rows"))
    assert "have no rows" in caplog.text
