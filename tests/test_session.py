from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest

from shelfcast.session import (
    CHECKPOINT_SETTING,
    create_scratch_folder,
    shared_folder,
    spooled,
    ensure_parallelism,
)


def make_stub_session(master: str, checkpoint_dirs: list[str]) -> SimpleNamespace:
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf={}, sparkContext=context)


def test_cluster_session_requires_configured_shared_folder():
    checkpoint_dirs = []
    cluster_session = make_stub_session("yarn", checkpoint_dirs)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        shared_folder(cluster_session)
    cluster_session.conf[CHECKPOINT_SETTING] = "hdfs:///shared"
    assert [shared_folder(cluster_session)] == checkpoint_dirs == ["hdfs:///shared"]


def test_local_session_creates_default_shared_folder():
    assert Path(shared_folder(make_stub_session("local[2]", []))).is_dir()


def test_scratch_folder_is_created_under_shared_folder(spark):
    assert Path(create_scratch_folder(spark)).parent == Path(shared_folder(spark))


def test_spooled_files_are_deleted_on_context_exit(spark):
    with spooled(spark.range(5)) as df:
        files = [Path(uri.removeprefix("file://")) for uri in df.inputFiles()]
        assert df.count() == 5 and all(file.exists() for file in files)
    assert not files[0].parent.exists() and files[0].parent.parent.exists()


def test_ensure_parallelism_repartitions_only_with_too_few_partitions(spark):
    df = spark.range(100, numPartitions=spark.sparkContext.defaultParallelism)
    assert ensure_parallelism(df, "id") is df
    assert (
        ensure_parallelism(df.coalesce(1), "id").rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )
