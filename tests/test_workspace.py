"""Tests for the shared directory, scratch tables, shuffle partition tuning and concurrent actions."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from wardlight.session import tune_shuffle_partitions
from wardlight.workspace import (
    run_concurrently,
    checkpoint_reliably,
    resolve_output_path,
    scratch_tables,
    get_shared_dir,
)


def test_checkpoints_and_default_outputs_use_configured_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    existing_checkpoints = set(Path(checkpoint_dir).glob("*/rdd-*"))
    df = checkpoint_reliably(spark.range(5))
    assert set(Path(checkpoint_dir).glob("*/rdd-*")) - existing_checkpoints
    assert df.count() == 5
    assert resolve_output_path(spark, None, "table").startswith(checkpoint_dir)
    assert resolve_output_path(spark, "s3a://lake", "table") == "s3a://lake/table"


def test_cluster_requires_checkpoint_dir():
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(session)


def test_scratch_tables_are_deleted_on_error_without_affecting_other_jobs(spark):
    shared_dir = Path(get_shared_dir(spark))
    with scratch_tables(spark) as materialize_for_other_job:
        other_job_df = materialize_for_other_job(spark.range(3))
        existing_paths = set(shared_dir.iterdir())
        with pytest.raises(KeyError), scratch_tables(spark) as materialize:
            assert (
                materialize(spark.range(5)).count() == 5
                and set(shared_dir.iterdir()) > existing_paths
            )
            raise KeyError
        assert set(shared_dir.iterdir()) == existing_paths and other_job_df.count() == 3


@pytest.mark.parametrize(
    ("chosen", "size", "partitions"),
    [(None, 1 << 40, "4096"), (None, 100 << 40, "50000"), ("7", 1 << 40, "7")],
)
def test_shuffle_partitions_scale_with_input_unless_configured(
    spark, tmp_path, monkeypatch, chosen, size, partitions
):
    session = spark.newSession()
    session.conf.unset("spark.sql.shuffle.partitions")
    if chosen:
        session.conf.set("spark.sql.shuffle.partitions", chosen)
    monkeypatch.setattr("wardlight.session.size_in_bytes", lambda *_: size)
    tune_shuffle_partitions(session, str(tmp_path))
    assert session.conf.get("spark.sql.shuffle.partitions") == partitions


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(
        spark, lambda size: spark.range(size).count(), [3, 1, 2]
    ) == [3, 1, 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda size: 1 / size, [1, 0])
