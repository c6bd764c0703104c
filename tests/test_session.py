"""Tests for session config, the shared scratch directory and the metadata collection limit."""

from types import SimpleNamespace

import pytest

from snapdelta.scratch import get_shared_root, staged
from snapdelta.session import collect_metadata
from tests.support import get_file_mtimes


def test_explicit_config_overrides_session_defaults(spark):
    assert spark.conf.get("spark.sql.session.timeZone") == "America/Los_Angeles"
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass").endswith(
        "RocksDBStateStoreProvider"
    )


def test_shared_root_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_staged_writes_to_shared_root_and_cleans_up_on_exit(spark):
    root = spark.conf.get("spark.checkpoint.dir")
    with staged(spark.range(5)) as staged_df:
        assert staged_df.count() == 5
        assert all(root in file for file in staged_df.inputFiles())
    assert not [file for file in get_file_mtimes(root) if "temporary-" in str(file)]


def test_collect_metadata_raises_over_limit_instead_of_truncating(spark):
    assert len(collect_metadata(spark.range(3), 3, "things")) == 3
    with pytest.raises(ValueError, match="at most 3 things"):
        collect_metadata(spark.range(4), 3, "things")
