"""The shared working folder comes from the session's checkpoint setting."""

import os

from freedocks.session import CHECKPOINT_DIR_KEY, new_work_path, shared_dir


def test_shared_dir_is_the_checkpoint_setting(spark):
    configured = spark.conf.get(CHECKPOINT_DIR_KEY, None) or spark.sparkContext.getCheckpointDir()
    assert shared_dir(spark) == configured.rstrip("/")


def test_work_paths_are_new_and_under_the_shared_dir(spark):
    a, b = new_work_path(spark, "report"), new_work_path(spark, "report")
    assert a != b
    assert os.path.dirname(a) == shared_dir(spark)
    assert not os.path.exists(a)
