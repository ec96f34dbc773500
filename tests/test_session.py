"""Test Spark session configuration handling and scratch directory cleanup."""

from __future__ import annotations

from pathlib import Path
from unittest.mock import Mock

import pytest

from txflow.session import session_defaults
from txflow.sources.scratch import Scratch, get_scratch_root


def test_scratch_uses_checkpoint_dir_and_deletes_only_its_own_files(spark):
    unrelated_dir = Path(get_scratch_root(spark), "bystander")
    unrelated_dir.mkdir(parents=True)
    with Scratch(spark) as scratch:
        (scratch_file,) = scratch.store(spark.range(1, numPartitions=1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in scratch_file
    assert not Path(scratch_file.removeprefix("file://")).exists()
    assert unrelated_dir.exists()


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    cluster_session = Mock()
    cluster_session.sparkContext.master = "yarn"
    cluster_session.sparkContext.getCheckpointDir.return_value = (
        cluster_session.conf.get.return_value
    ) = None
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_scratch_root(cluster_session)


def test_session_defaults_preserve_existing_config_and_revert_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    original_value = spark.conf.get(configured_key)
    with session_defaults(spark, {configured_key: "999", unset_key: "7"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == (
            original_value,
            "7",
        )
    assert (spark.conf.get(configured_key), spark.conf.get(unset_key, None)) == (
        original_value,
        None,
    )
