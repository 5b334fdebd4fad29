"""Shared helpers for reading job inputs and resolving output targets."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from serialis.catalog import Catalog, split_sources
from serialis.operators.journals import clean_rows
from serialis.sources.tables import read_table
from serialis.sources.workspace import create_scratch_folder


def read_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the rows of all journal sources."""
    return clean_rows(read_table(spark, data_dir, "journal_rows"))


def read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the records of all category sources."""
    return read_table(spark, data_dir, "category_records")


def open_catalog(
    spark: SparkSession, data_dir: str, *, by_overlap: bool = False
) -> Catalog:
    """Build a catalogue from all sources in ``data_dir``, in ascending ``source_no`` order."""
    return (
        Catalog(spark, by_overlap=by_overlap)
        .add_journal_sources(read_listing(spark, data_dir))
        .add_category_sources(read_records(spark, data_dir))
    )


def resolve_target_path(spark: SparkSession, target: str | None) -> str:
    """Return ``target``, or a new scratch directory if it is None."""
    return create_scratch_folder(spark, "store") if target is None else target


def resolve_target_table(
    spark: SparkSession, table: str | None
) -> tuple[str, str | None]:
    """Return ``(table, None)``, or a new scratch table's name and location if ``table`` is None."""
    if table is not None:
        return table, None
    return f"serialis_{uuid.uuid4().hex}", create_scratch_folder(spark, "table")


def split_by_source(df: DataFrame) -> dict[int, DataFrame]:
    """Return one DataFrame per ``source_no``, keyed in ascending order."""
    source_nos = [source.source_no for source in split_sources(df)]
    return {
        source_no: df.where(df["source_no"] == source_no) for source_no in source_nos
    }
