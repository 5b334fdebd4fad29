from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from serialis.sources.workspace import (
    CHECKPOINT_DIR_KEY,
    materialize,
    materialize_and_count,
    release,
    releasing_steps,
    create_scratch_folder,
)
from tests.support import values


def test_materialized_results_stay_in_checkpoint_dir_until_released(
    spark, tmp_path_factory
):
    spark.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    df, odd_count = materialize_and_count(spark.range(5), F.col("id") % 2 == 1)
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    files = [Path(urlparse(file).path) for file in df.inputFiles()]
    assert (values(df, "id"), odd_count) == ([0, 1, 2, 3, 4], 2)
    assert files and all(
        file.is_relative_to(urlparse(checkpoint_dir).path) for file in files
    )
    release(df)
    assert not any(file.exists() for file in files)


def test_scope_exit_releases_all_but_retained_results(spark):
    def is_materialized(df):
        return Path(urlparse(df.inputFiles()[0]).path).exists()

    with pytest.raises(OSError), releasing_steps():
        with releasing_steps() as retain:
            released_df = materialize(spark.range(1))
            retained_df = retain(materialize(spark.range(1)))
        assert is_materialized(retained_df) and not is_materialized(released_df)
        raise OSError("the job failed")
    assert not is_materialized(retained_df)


def test_scratch_folders_are_unique(spark):
    assert create_scratch_folder(spark, "test") != create_scratch_folder(spark, "test")


@pytest.mark.parametrize("master", ["yarn", "spark://localhost:7077"])
def test_cluster_requires_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context), "test"
        )
