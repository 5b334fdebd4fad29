"""Read delivered files as one row per file: ``file_id``, ``file_name`` and ``file_text``."""

import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from serialis.sources.archives import read_texts

# Files up to this decompressed size are parsed as one string; larger ones are split across tasks.
MAX_WHOLE_FILE_BYTES = 32 << 20

# Drop folder layout: partitioned by source and optionally by upload, with files named by their ID.
_DROP_FOLDER_PATTERNS = {
    "source_no": r"/source_no=(-?\d+)",
    "upload_no": r"/upload_no=(-?\d+)",
    "file_id": r"/(-?\d+)(?:\.[^/]*)?$",
}


def is_delivery_table(path: str) -> bool:
    """Return whether the path is a Parquet table with one row per file, rather than raw files."""
    return str(path).rstrip("/").endswith(".parquet")


def _glob_status(spark: SparkSession, pattern: str) -> Sequence:
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    fs = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return fs.globStatus(path) or ()


def is_drop_folder(spark: SparkSession, path: str) -> bool:
    """Return whether file paths encode their keys, as in ``source_no=<n>/<file_id>.csv``.

    Ranking files use the layout ``source_no=<n>/upload_no=<n>/<file_id>.json``.
    """
    return bool(_glob_status(spark, f"{str(path).rstrip('/')}/source_no=*"))


def drop_folder_pattern(columns: Sequence[str]) -> str:
    """Build the regex that matches drop folder paths for deliveries with these columns."""
    return "".join(
        pattern for name, pattern in _DROP_FOLDER_PATTERNS.items() if name in columns
    )


def list_hidden_entries(spark: SparkSession, path: str) -> list[str]:
    """List the files and folders named ``_*`` or ``.*`` at a path, which Spark's readers skip."""
    hidden_paths = []
    level_glob = str(path).rstrip("/")
    statuses = _glob_status(spark, level_glob)
    while _glob_status(spark, level_glob):
        names = [status.getPath().toString() for status in statuses]
        hidden_paths += [
            name for name in names if name.rpartition("/")[2].startswith(("_", "."))
        ]
        statuses, level_glob = (
            _glob_status(spark, f"{level_glob}/[_.]*"),
            f"{level_glob}/*",
        )
    return sorted(hidden_paths)


def _scan_binary_files(spark: SparkSession, path: str) -> DataFrame:
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(str(path))
    )


def read_files(
    spark: SparkSession,
    path: str,
    first_file_id: int,
    max_whole_file_bytes: int = MAX_WHOLE_FILE_BYTES,
) -> DataFrame:
    """Read a file, folder tree or glob of UTF-8 files, assigning file IDs in name order.

    Compressed files are decompressed. An unreadable file has null text and an error in ``damage``.
    A file flagged ``is_large`` is left unread, with empty text. See also ``list_hidden_entries``.
    """
    binary_df = _scan_binary_files(spark, path)
    return _read_named_files(
        binary_df, sorted(binary_df.inputFiles()), first_file_id, max_whole_file_bytes
    )


def _read_named_files(
    binary_df: DataFrame,
    names: list[str],
    first_file_id: int,
    max_whole_file_bytes: int,
) -> DataFrame:
    file_ids_df = binary_df.sparkSession.createDataFrame(
        pa.table(
            {
                "file_id": range(first_file_id, first_file_id + len(names)),
                "file_name": names,
            }
        ),
        "file_id bigint, file_name string",
    )
    is_small = F.col("length") <= max_whole_file_bytes
    file_name = F.input_file_name().alias("file_name")
    # Spark's scan skips zero-length files.
    empty_df = file_ids_df.join(binary_df.select(file_name), "file_name", "left_anti")
    small_df = binary_df.where(is_small).select(file_name, "content")
    texts_df = read_texts(
        small_df.union(empty_df.select("file_name", F.lit(b""))), max_whole_file_bytes
    )
    large_df = binary_df.where(~is_small).select(
        file_name, F.lit(True).alias("is_large")
    )
    files = texts_df.unionByName(large_df, allowMissingColumns=True).fillna(
        {"is_large": False}
    )
    text = F.when(F.col("is_large"), "").otherwise(F.col("file_text"))
    return files.withColumn("file_text", text).join(file_ids_df, "file_name")


def read_drop_folder(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_whole_file_bytes: int = MAX_WHOLE_FILE_BYTES,
) -> tuple[DataFrame, list[str]]:
    """Read files like ``read_files``, extracting the key columns of ``schema`` from each path.

    Also returns the paths that do not match the drop folder layout; those files are skipped.
    """
    binary_df = _scan_binary_files(spark, path)
    pattern = drop_folder_pattern(schema.names)
    all_paths = set(binary_df.inputFiles())
    matched_paths = set(filter(re.compile(pattern, re.ASCII).search, all_paths))
    key_fields = [
        schema[name] for name in _DROP_FOLDER_PATTERNS if name in schema.names
    ]
    key_columns = {
        field.name: F.regexp_extract("file_name", pattern, group).try_cast(
            field.dataType
        )
        for group, field in enumerate(key_fields, 1)
    }
    files = _read_named_files(binary_df, sorted(matched_paths), 0, max_whole_file_bytes)
    return files.withColumns(key_columns), sorted(all_paths - matched_paths)
