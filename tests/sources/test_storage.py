from types import SimpleNamespace

import pytest

from casemart.session import run_concurrently
from casemart.sources.storage import (
    exists,
    materialize,
    qualify_path,
    scratch,
    get_shared_folder,
    stage,
)


def test_intermediate_results_are_written_to_shared_folder(spark):
    shared_dir = qualify_path(spark, get_shared_folder(spark)).removeprefix("file:")
    assert all(shared_dir in file for file in stage(spark.range(3)).inputFiles())
    assert b"ReliableCheckpointRDD" in materialize(spark.range(3)).rdd.toDebugString()
    assert shared_dir in spark.sparkContext.getCheckpointDir()


def test_cluster_without_checkpoint_dir_raises():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_scratch_context_deletes_only_its_own_temporary_files(spark):
    existing_file = stage(spark.range(1)).inputFiles()[0]
    with scratch(spark):
        temp_file = run_concurrently({"inside": lambda: stage(spark.range(1))})[
            "inside"
        ].inputFiles()[0]
        retained_file = stage(spark.range(1), keep=True).inputFiles()[0]
    assert [
        exists(spark, path) for path in (existing_file, temp_file, retained_file)
    ] == [True, False, True]
