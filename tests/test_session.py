from types import SimpleNamespace

import pytest

from forecourt.session import (
    fits_broadcast,
    materialize,
    map_concurrently,
    session_settings,
    get_shared_folder,
)


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    assert materialized_df.count() == 3
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


def test_cluster_session_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)


def test_map_concurrently_raises_after_other_tasks_finish(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, lambda n: results.append(6 // n), [0, 2, 3])
    assert sorted(results) == [2, 3]


def test_session_settings_are_restored_on_exit(spark):
    overrides = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.files.openCostInBytes": "1",
    }
    original_settings = {key: spark.conf.get(key) for key in overrides}
    with session_settings(spark, overrides):
        assert {key: spark.conf.get(key) for key in overrides} == overrides
    assert {key: spark.conf.get(key) for key in overrides} == original_settings


def test_fits_broadcast_uses_uncompressed_size(spark):
    narrow_df, wide_df = (
        materialize(spark.range(100).selectExpr(f"repeat('x', {n}) AS text"))
        for n in (10, 10_000)
    )
    assert fits_broadcast(narrow_df, max_bytes=100_000)
    assert not fits_broadcast(wide_df, max_bytes=100_000)
    assert fits_broadcast(wide_df.limit(0), max_bytes=0)
