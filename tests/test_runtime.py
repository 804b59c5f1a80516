from types import SimpleNamespace

import pytest

from tertulia.runtime import run_in_parallel, shared_folder


def session(master, **conf):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_shared_folder_uses_configured_checkpoint_dir():
    cluster_session = session("yarn", **{"spark.checkpoint.dir": "hdfs://shared/"})
    assert shared_folder(cluster_session) == "hdfs://shared"


def test_shared_folder_uses_local_filesystem_in_local_mode():
    assert shared_folder(session("local[2]")).startswith("file://")


def test_parallel_actions_all_finish_before_a_failure_is_raised(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(
            spark, lambda: 1 // 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
