from types import SimpleNamespace

import pytest

from daymark.session import JobPool
from daymark.sources.storage import cached, scratch_folder


def test_pooled_jobs_inherit_caller_job_group(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "morning run")
    try:
        with JobPool(spark) as pool:
            future = pool.submit(lambda: sc.getLocalProperty("spark.jobGroup.id"))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert future.result() == "morning run"


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(sparkContext=sc, conf={}))


def test_cached_dataframe_is_unpersisted_on_error(spark):
    with pytest.raises(ZeroDivisionError), cached(spark.range(17)) as df:
        assert df.storageLevel.useMemory
        raise ZeroDivisionError
    assert not df.storageLevel.useMemory
