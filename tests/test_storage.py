from __future__ import annotations

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from postlake import storage
from postlake.session import overridden


def test_scratch_dir_is_created_in_shared_dir_and_removed_on_exit(spark):
    with storage.ScratchDir(spark, "test") as scratch:
        saved_df, total = scratch.save_measured(spark.range(5), F.sum("id"))
        assert (saved_df.count(), total) == (5, 10)
        assert Path(scratch.root).is_relative_to(
            spark.conf.get(storage.CHECKPOINT_SETTING)
        )
    assert not Path(scratch.root).exists()


def test_clear_scratch_preserves_unrelated_files_in_shared_dir(spark):
    unrelated_file = Path(storage.get_shared_folder(spark), "foreign")
    scratch = storage.ScratchDir(spark, "test")
    unrelated_file.write_text("not ours")
    storage.write_note(spark, scratch.path("note"))
    storage.clear_scratch(spark)
    assert unrelated_file.exists() and not Path(scratch.root).exists()


def test_missing_shared_dir_raises_on_cluster():
    cluster_session = Mock()
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=storage.CHECKPOINT_SETTING):
        storage.get_shared_folder(cluster_session)


def test_overridden_config_is_restored_after_error(spark):
    with pytest.raises(ZeroDivisionError), overridden(
        spark, {"spark.sql.shuffle.partitions": "3", "made.up": "1"}
    ):
        raise ZeroDivisionError
    assert (
        spark.conf.get("spark.sql.shuffle.partitions"),
        spark.conf.get("made.up", None),
    ) == ("8", None)
