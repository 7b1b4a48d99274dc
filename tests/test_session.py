from pathlib import Path
from unittest.mock import Mock

import pytest

from quayside.session import create_scratch_folder, get_shared_folder


def make_session(master, checkpoint_dir=None):
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    session.sparkContext.setCheckpointDir.side_effect = lambda folder: (
        session.sparkContext.getCheckpointDir.configure_mock(return_value=folder)
    )
    return session


def test_shared_folder_uses_configured_checkpoint_dir():
    assert get_shared_folder(make_session("yarn", "hdfs:///shared")) == "hdfs:///shared"


def test_cluster_without_checkpoint_dir_raises():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_session("yarn"))


def test_local_mode_falls_back_to_temporary_folder():
    session = make_session("local[2]")
    folder = get_shared_folder(session)
    assert Path(folder).is_dir()
    session.sparkContext.setCheckpointDir.assert_called_once_with(folder)


def test_scratch_folders_are_unique_and_under_shared_folder(spark):
    first = create_scratch_folder(spark)
    second = create_scratch_folder(spark)
    assert first != second
    assert first.startswith(get_shared_folder(spark))
