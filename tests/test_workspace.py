import os

import pytest

from skytrail.workspace import (
    WorkspaceNotConfigured,
    fresh_folder,
    normalized,
    path_exists,
    shared_root,
    write_committed,
)


def test_normalized_paths():
    assert normalized("file:/tmp/a/") == normalized("/tmp/a") == normalized("file:///tmp/a")
    assert normalized("hdfs://nn/lake/silver/") == "hdfs://nn/lake/silver"
    assert normalized("relative/dir") == os.path.abspath("relative/dir")


def test_existence_and_commit_marker(spark, scratch):
    target = f"{scratch}/layer"
    assert not path_exists(spark, target) and not write_committed(spark, target)
    spark.range(3).write.parquet(target)
    assert path_exists(spark, target) and write_committed(spark, target)
    os.makedirs(f"{scratch}/empty")
    assert path_exists(spark, f"{scratch}/empty") and not write_committed(spark, f"{scratch}/empty")


def test_fresh_folders_are_distinct_and_below_the_shared_root(spark):
    a, b = fresh_folder(spark, "job"), fresh_folder(spark, "job")
    assert a != b and a.startswith(shared_root(spark) + "/skytrail/job-")


def test_missing_shared_root_is_reported():
    class NoConf:
        class conf:
            @staticmethod
            def get(key, default=None):
                return default

        class sparkContext:
            master = "spark://cluster:7077"

            @staticmethod
            def getCheckpointDir():
                return None

    with pytest.raises(WorkspaceNotConfigured):
        shared_root(NoConf())
