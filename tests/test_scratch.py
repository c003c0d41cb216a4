from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tallymart.scratch import materialize, shared_folder, temporary_folder
from tests.helpers import rows


def test_materialized_files_are_written_to_shared_directory_and_deleted_on_exit(spark):
    shared_dir = Path(urlparse(shared_folder(spark)).path)
    with temporary_folder(spark) as temp_dir:
        materialized_df = materialize(spark.range(3), temp_dir)
        files = [Path(urlparse(uri).path) for uri in materialized_df.inputFiles()]
        assert rows(materialized_df) == [(0,), (1,), (2,)]
        assert all(file.is_relative_to(shared_dir) for file in files)
    assert shared_dir.exists() and not any(file.exists() for file in files)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
