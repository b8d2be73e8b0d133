"""Tests for the storage location of intermediate results."""

from types import SimpleNamespace
from unittest.mock import Mock

import pytest

from tallyloom.scratch import CHECKPOINT_DIR, materialize, get_shared_folder


def make_unconfigured_session(master: str) -> SimpleNamespace:
    context = Mock(master=master, **{"getCheckpointDir.return_value": None})
    return SimpleNamespace(sparkContext=context, conf={})


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3), "numbers")
    assert materialized_df.count() == 3
    assert all(
        spark.conf.get(CHECKPOINT_DIR) in path for path in materialized_df.inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    with pytest.raises(ValueError, match=CHECKPOINT_DIR):
        get_shared_folder(make_unconfigured_session(master))


def test_local_mode_defaults_to_temp_checkpoint_dir():
    session = make_unconfigured_session("local[4]")
    get_shared_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once()
