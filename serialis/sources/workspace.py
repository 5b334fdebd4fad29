"""Scratch space on shared storage for intermediate results that must survive executor loss."""

import re
import tempfile
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from serialis.sources.folders import TemporaryFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_INTERMEDIATE_FOLDERS: WeakKeyDictionary[DataFrame, TemporaryFolder] = (
    WeakKeyDictionary()
)
_FOLDERS_TO_RELEASE: ContextVar[list[TemporaryFolder]] = ContextVar("steps_to_release")


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


@contextmanager
def using_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override session configuration for the duration of a ``with`` block."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _get_scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir and not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    return checkpoint_dir or tempfile.gettempdir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a folder under ``spark.checkpoint.dir`` that is kept until the application exits."""
    return TemporaryFolder(spark, _get_scratch_root(spark), purpose).location


def create_intermediate_folder(spark: SparkSession) -> TemporaryFolder:
    """Create a folder for an intermediate result, which ``releasing_steps`` can delete early."""
    folder = TemporaryFolder(spark, _get_scratch_root(spark), "step")
    _FOLDERS_TO_RELEASE.get([]).append(folder)
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch space and read it back.

    This truncates lineage, avoids recomputation, and gives the planner the accurate size statistics
    it needs to choose join strategies in iterative jobs. Upstream shuffle files are cleaned up.
    """
    spark = df.sparkSession
    folder = create_intermediate_folder(spark)
    with using_settings(spark, _SHUFFLE_CLEANUP_CONF):
        df.write.parquet(folder.path("rows"))
    materialized_df = spark.read.schema(df.schema).parquet(folder.path("rows"))
    _INTERMEDIATE_FOLDERS[materialized_df] = folder
    return materialized_df


def materialize_and_count(
    df: DataFrame, where: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and count its rows (those matching ``where``) during the write."""
    observation = Observation()
    count_expr = F.count("*") if where is None else F.count(F.when(where, True))
    return (
        materialize(df.observe(observation, count_expr.alias("rows"))),
        observation.get["rows"],
    )


def release(*dfs: DataFrame) -> None:
    """Delete the files backing ``materialize`` results that will not be read again."""
    for df in dfs:
        _INTERMEDIATE_FOLDERS.pop(df).remove()


@contextmanager
def releasing_steps() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the intermediate results written in a ``with`` block on exit, even if it raises.

    Yields a function that exempts a ``materialize`` result from this cleanup and returns it.
    """
    parent_folders = _FOLDERS_TO_RELEASE.get([])
    scope_folders = []

    def retain(df: DataFrame) -> DataFrame:
        scope_folders.remove(_INTERMEDIATE_FOLDERS[df])
        parent_folders.append(_INTERMEDIATE_FOLDERS[df])
        return df

    token = _FOLDERS_TO_RELEASE.set(scope_folders)
    try:
        yield retain
    finally:
        _FOLDERS_TO_RELEASE.reset(token)
        for folder in scope_folders:
            folder.remove()
