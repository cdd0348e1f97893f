"""Tests for the session checkpoint directory and temporary config defaults."""

from unittest.mock import Mock

import pytest

from weirline.session import ensure_checkpoint_root, defaulting


def session_without_checkpoint_folder(master: str) -> Mock:
    spark = Mock()
    spark.conf.get.return_value = spark.sparkContext.getCheckpointDir.return_value = (
        None
    )
    spark.sparkContext.master = master
    return spark


@pytest.mark.parametrize(
    "master", ["yarn", "spark://head:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_shared_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_checkpoint_root(session_without_checkpoint_folder(master))


def test_local_session_falls_back_to_temporary_checkpoint_dir():
    spark = session_without_checkpoint_folder("local[2]")
    checkpoint_root = ensure_checkpoint_root(spark)
    spark.sparkContext.setCheckpointDir.assert_called_once_with(checkpoint_root)


def test_config_defaults_preserve_existing_values_and_are_unset_on_exit(spark):
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    with defaulting(
        spark, {"spark.sql.shuffle.partitions": "77", "spark.weirline.example": "on"}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == original_partitions
        assert spark.conf.get("spark.weirline.example") == "on"
    assert spark.conf.get("spark.weirline.example", None) is None
