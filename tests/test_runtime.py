"""Tests for staging in the shared folder and for Spark session defaults."""

from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from perigee.runtime.scratch import get_shared_folder, materialize, staging_scope
from perigee.runtime.session import default_settings, run_concurrently


def test_tables_are_staged_in_shared_folder_and_deleted_on_scope_exit(spark):
    with staging_scope():
        [staged_df] = run_concurrently(spark, [lambda: materialize(spark.range(3))])
        staged_file = Path(urlparse(staged_df.inputFiles()[0]).path)
        assert staged_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
        assert staged_df.count() == 3
    assert not staged_file.exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = Mock()
    cluster_session.conf.get.return_value = None
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)


def test_default_settings_preserve_caller_config_and_reset_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with default_settings(spark, {configured_key: "3", unset_key: "5"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "5")
    assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "0")
