from types import SimpleNamespace

import pytest

from tallyhouse.session import (
    CHECKPOINT_SETTING,
    materialize,
    run_concurrently,
    get_shared_folder,
)


def make_mock_session(master, checkpoint_dir=None):
    """Return a mock SparkSession with the given master and checkpoint directory setting."""
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(
        sparkContext=context, conf={CHECKPOINT_SETTING: checkpoint_dir}
    )


def test_uses_configured_checkpoint_dir():
    assert (
        get_shared_folder(make_mock_session("yarn", "hdfs:///shared/"))
        == "hdfs:///shared"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_folder(make_mock_session(master))


def test_local_mode_reuses_temporary_checkpoint_dir():
    session = make_mock_session("local[2]")
    assert get_shared_folder(session) == get_shared_folder(session)


def test_materialize_uses_reliable_checkpoint(spark):
    lineage = materialize(spark.range(5))._jdf.queryExecution().toRdd().toDebugString()
    assert "ReliableCheckpointRDD" in lineage


def test_run_concurrently_preserves_order_and_raises_first_error(spark):
    assert run_concurrently(
        spark, lambda size: spark.range(size).count(), [3, 1, 2]
    ) == [3, 1, 2]
    with pytest.raises(KeyError, match="first"):
        run_concurrently(spark, {"fine": 1}.__getitem__, ["fine", "first", "second"])
