from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from assaymill.session import run_in_parallel
from assaymill.sources.scratch import (
    freeing_shuffles,
    materialize,
    scratch_scope,
    get_shared_folder,
)


def get_input_files(df) -> list[Path]:
    return [Path(urlparse(file).path) for file in df.inputFiles()]


def test_materialize_writes_to_session_shared_folder(spark):
    shared_folder = urlparse(get_shared_folder(spark)).path
    files = get_input_files(materialize(spark.range(3)))
    assert files and all(file.is_relative_to(shared_folder) for file in files)


def test_scratch_scope_deletes_only_files_created_in_scope_by_any_thread(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope(spark):
        (scoped_files,) = run_in_parallel(
            spark, [lambda: get_input_files(materialize(spark.range(3)))]
        )
        assert all(file.exists() for file in scoped_files)
    assert not any(file.exists() for file in scoped_files)
    assert unscoped_df.count() == 3


def test_shuffle_cleanup_preserves_materialized_result_and_restores_config(spark):
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    with freeing_shuffles(spark):
        counts_df = materialize(spark.range(99).groupBy("id").count())
    assert counts_df.count() == 99 and spark.conf.get(config_key) == "false"


def session_without_shared_folder(master: str) -> SimpleNamespace:
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(
        sparkContext=context, conf={"spark.sql.warehouse.dir": "file:/tables/"}
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[3,2,1024]"])
def test_cluster_session_requires_shared_folder(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(session_without_shared_folder(master))


def test_local_session_falls_back_to_warehouse_dir():
    assert get_shared_folder(session_without_shared_folder("local[8]")).startswith(
        "file:/tables/"
    )
