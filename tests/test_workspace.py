import os

import pytest

from farelab import __version__
from farelab.sources.workspace import dataset_tag, fresh_dir, glob_paths, path_exists, touch, work_dir


def test_workspace_lives_under_the_checkpoint_folder(spark, sf0001):
    root = spark.conf.get("spark.checkpoint.dir")
    wd = work_dir(spark, sf0001)
    assert wd.startswith(root.rstrip("/") + f"/farelab-{__version__}/")
    assert wd.endswith(dataset_tag(sf0001))
    assert dataset_tag(sf0001) == dataset_tag(sf0001 + "/")
    assert dataset_tag(sf0001) != dataset_tag(sf0001 + "x")


def test_run_folders_are_new_and_ordered(spark, sf0001):
    a = fresh_dir(spark, sf0001, "kind")
    b = fresh_dir(spark, sf0001, "kind")
    assert a != b and a < b
    assert not path_exists(spark, a)


def test_markers_are_created_once_and_found_by_glob(spark, tmp_path):
    marker = str(tmp_path / "attempt-1" / "_READY")
    touch(spark, marker)
    assert path_exists(spark, marker)
    with pytest.raises(Exception):
        touch(spark, marker)
    found = glob_paths(spark, str(tmp_path) + "/attempt-*/_READY")
    assert [os.path.basename(os.path.dirname(p)) for p in found] == ["attempt-1"]
