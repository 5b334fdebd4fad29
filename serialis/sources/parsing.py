"""Parse delivered files of any size into per-file validation results and one table of records."""

from types import ModuleType
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from serialis.operators.keyed import union_all
from serialis.sources.large_files import CorruptFileError
from serialis.sources.tables import literal_row
from serialis.sources.workspace import materialize

# Placeholder digest for a file whose text could not be read.
EMPTY_TEXT = ""

_FILE_KEY_COLUMNS = ("source_no", "upload_no", "file_id")
# Defaults for columns that are only present when files are read from a folder.
_COLUMN_DEFAULTS = {
    "file_name": "string(NULL)",
    "damage": "string(NULL)",
    "is_large": "false",
}


class ParseResult(NamedTuple):
    """Per-file validation results and the records of valid files, both with the file key columns.

    Each ``verdicts`` row has ``file_name``, ``digest`` and either ``record_count`` or a rejection
    ``reason``. A rejected file also has its ``rejected_text``, unless it is large.
    """

    verdicts: DataFrame
    records: DataFrame


def _parse_large_file(
    parser: ModuleType, file_row: Row, empty_records: DataFrame
) -> ParseResult:
    spark = empty_records.sparkSession
    metadata = file_row.asDict()
    result = {
        "digest": EMPTY_TEXT,
        "record_count": None,
        "reason": None,
        "rejected_text": None,
    }
    try:
        records, count, digest = parser.read_large_file(
            spark, unquote(file_row.file_name)
        )
    except CorruptFileError as error:
        return ParseResult(
            literal_row(spark, **metadata, **result | {"reason": str(error)}),
            empty_records,
        )
    result |= {"digest": digest, "record_count": count}
    records = records.withColumns(
        {name: F.lit(value) for name, value in metadata.items()}
    )
    return ParseResult(
        literal_row(spark, **metadata, **result), records.select(empty_records.columns)
    )


def parse_files(parser: ModuleType, files: DataFrame) -> ParseResult:
    """Parse files once with ``journal_csv`` or ``category_json``, materializing to scratch space.

    Small files are parsed together, each within one task. Each large file is then split across all
    tasks. A file gets the same validation result, digest and records either way.
    """
    key_columns = [name for name in _FILE_KEY_COLUMNS if name in files.columns]
    missing_columns = {
        name: F.expr(value)
        for name, value in _COLUMN_DEFAULTS.items()
        if name not in files.columns
    }
    validation_columns = {
        "digest": F.nvl("digest", F.lit(EMPTY_TEXT)),
        "reason": F.coalesce("damage", "reason"),
        "rejected_text": F.when(F.isnotnull("reason"), F.col("file_text")),
    }
    parsed_df = (
        parser.open_files(files.withColumns(missing_columns))
        .withColumns(validation_columns)
        .drop("file_text")
    )
    parsed_df = materialize(parsed_df)
    result_columns = (
        *key_columns,
        "file_name",
        "digest",
        "record_count",
        "reason",
        "rejected_text",
    )
    small_result = ParseResult(
        parsed_df.where("NOT is_large").select(*result_columns),
        parser.records_in(parsed_df, *key_columns),
    )
    if "is_large" in missing_columns:
        return small_result
    large_files = (
        parsed_df.where("is_large").select(*key_columns, "file_name").collect()
    )
    results = [
        small_result,
        *(
            _parse_large_file(parser, row, small_result.records.limit(0))
            for row in large_files
        ),
    ]
    return ParseResult(*map(union_all, zip(*results)))
