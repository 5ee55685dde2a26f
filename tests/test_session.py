"""The shared folder of a local session that names none."""

import os
from unittest.mock import MagicMock

from basketlens.session import shared_dir


def test_local_session_without_a_folder_gets_one():
    spark = MagicMock()
    spark.conf.get.return_value = spark.sparkContext.getCheckpointDir.return_value = None
    spark.sparkContext.master = "local[2]"
    spark.conf.set.side_effect = RuntimeError("core settings can't change in a running session")
    folder = shared_dir(spark)
    assert os.path.isdir(folder)
    spark.sparkContext.setCheckpointDir.assert_called_once_with(folder)
