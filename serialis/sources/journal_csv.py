"""Parser for journal listings in CSV.

Column order varies between journal directories, and a corrupt file must be rejected as a whole.
Spark's CSV reader supports neither: it applies one schema to all files and validates records
individually. Files are therefore read as text, one per row, and parsed with column expressions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from serialis.functions.checksums import array_checksum, rows_checksum
from serialis.functions.text import join_list, null_to_empty_string
from serialis.sources.archives import ensure_decompressed
from serialis.sources.large_files import (
    CSV,
    MAX_RECORD_BYTES,
    CorruptFileError,
    LargeFile,
    read_file_fragments,
)
from serialis.sources.tables import literal_column

# The declared schema, mapping each CSV header to its output column name. All columns are strings.
HEADERS = {
    "Journal title": "title",
    "Journal ISSN (print version)": "issn",
    "Journal EISSN (online version)": "eissn",
    "Languages in which the journal accepts manuscripts": "languages",
    "Publisher": "publisher",
    "DOAJ Seal": "seal",
    "Journal license": "license",
    "APC": "apc",
}
REQUIRED_HEADERS = [
    header for header, name in HEADERS.items() if name not in ("issn", "eissn")
]

# RFC 4180, except that a quote that does not open a cell is a literal character. Quantifiers are
# possessive so that cells and records of any length are matched without recursion.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_UNQUOTED_PATTERN = r"[^,\r\n]*+"
_CELL_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"?)?+{_UNQUOTED_PATTERN}'
_CLOSED_CELL_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"|(?!")){_UNQUOTED_PATTERN}'
_RECORD_PATTERN = rf"(?=[^\r\n]){_CELL_PATTERN}(?:,{_CELL_PATTERN})*+"
_CLOSED_RECORD_PATTERN = rf"\A{_CLOSED_CELL_PATTERN}(?:,{_CLOSED_CELL_PATTERN})*+\z"
_QUOTED_CELL_PATTERN = rf'(?s)\A"({_QUOTED_CONTENT_PATTERN})"(.*)'
_TOO_MANY_CELLS_REASON = "a record has more cells than the header"


def _split_cells(record: Column) -> Column:
    return F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_CELL_PATTERN})"), 1
    )


def _unquote(cell: Column) -> Column:
    content, suffix = (
        F.regexp_extract(cell, _QUOTED_CELL_PATTERN, group) for group in (1, 2)
    )
    unquoted = F.concat(F.replace(content, F.lit('""'), F.lit('"')), suffix)
    return F.when(cell.startswith('"'), unquoted).otherwise(cell)


def _split_files(
    files: DataFrame, required: Sequence[str] = REQUIRED_HEADERS
) -> DataFrame:
    """Add ``records`` (arrays of cells, header row first), ``header`` and ``reason``."""
    text = F.regexp_replace("file_text", "^\N{BYTE ORDER MARK}", "")
    missing_headers = F.array_except(
        F.lit(list(required)).cast("array<string>"), "header"
    )
    has_extra_cells = F.exists(
        "records", lambda cells: F.size(cells) > F.size("header")
    )
    reason = (
        F.when(F.isnull("lines"), "file not found or unreadable")
        .when(F.size("lines") == 0, "file is empty")
        .when(
            ~F.element_at("lines", -1).rlike(_CLOSED_RECORD_PATTERN),
            "file ends inside quotes",
        )
        .when(
            F.size(missing_headers) > 0,
            F.concat(F.lit("missing columns: "), join_list(missing_headers)),
        )
        .when(has_extra_cells, _TOO_MANY_CELLS_REASON)
    )
    return (
        files.withColumn("lines", F.regexp_extract_all(text, F.lit(_RECORD_PATTERN), 0))
        .withColumn("records", F.transform("lines", _split_cells))
        .withColumn("header", F.transform(F.get("records", 0), _unquote))
        .withColumn("reason", reason)
    )


def open_files(files: DataFrame) -> DataFrame:
    """Parse files, adding the ``check_files`` columns, the ``records_in`` inputs and ``digest``.

    The digest covers the text's size and the exact text and position of every record. Unlike a
    whole-file hash, it can be computed in parallel for a large file.
    """
    record_count = F.when(F.isnull("reason"), F.size("records") - 1).cast("long")
    digest = F.concat(F.octet_length("file_text"), F.lit(":"), array_checksum("lines"))
    new_columns = {"record_count": record_count, "digest": digest}
    return _split_files(files).withColumns(new_columns).drop("lines")


def check_files(files: DataFrame) -> DataFrame:
    """Validate each ``file_text``, adding either a rejection ``reason`` or its ``record_count``."""
    return open_files(files).select(*files.columns, "record_count", "reason")


def parse_files(files: DataFrame, *kept: str) -> DataFrame:
    """Return one row per record of each valid file, with its zero-based ``row_no`` and raw cells.

    Missing cells and columns are filled with empty strings.
    """
    return records_in(open_files(files), *kept)


def records_in(parsed_df: DataFrame, *kept: str) -> DataFrame:
    """Explode the output of ``open_files`` into records, as described in ``parse_files``."""
    data_rows = F.when(F.isnull("reason"), F.slice("records", 2, F.size("records")))
    indices = F.transform(
        F.lit(list(HEADERS)), lambda name: F.array_position("header", name) - 1
    )
    declared_values = F.transform(
        "places", lambda index: null_to_empty_string(_unquote(F.get("cells", index)))
    )
    records = (
        parsed_df.withColumn("places", indices.cast("array<int>"))
        .select(*kept, "places", F.posexplode(data_rows).alias("row_no", "cells"))
        .withColumn("declared", declared_values)
    )
    columns = [
        F.col("declared")[index].alias(name)
        for index, name in enumerate(HEADERS.values())
    ]
    return records.select(*kept, F.col("row_no").cast("long"), *columns)


def get_column_sizes(files: DataFrame) -> DataFrame:
    """Return each well-formed file's distinct ``column_name`` values with its ``record_count``."""
    names = F.explode(F.when(F.isnull("reason"), F.array_distinct("header")))
    record_count = (F.size("records") - 1).alias("record_count")
    return _split_files(files, required=()).select(
        names.alias("column_name"), record_count
    )


def unpivot_cells(files: DataFrame) -> DataFrame:
    """Unpivot well-formed files with any header into ``column_name`` and ``value`` rows.

    If a file has duplicate column names, only the first occurrence is used.
    """
    data_rows = F.when(F.isnull("reason"), F.slice("records", 2, F.size("records")))
    deduped_header_sql = "transform(header, (name, at) -> if(array_position(header, name) > at, name, NULL))"
    parsed_df = _split_files(files, required=()).withColumn(
        "names", F.expr(deduped_header_sql)
    )
    return _zip_cells_with_header(
        parsed_df.select("names", F.explode(data_rows).alias("cells"))
    )


def _zip_cells_with_header(records: DataFrame) -> DataFrame:
    zipped_df = records.select(F.inline(F.arrays_zip("names", "cells"))).dropna()
    return zipped_df.select("names", _unquote(F.col("cells"))).toDF(
        "column_name", "value"
    )


def _split_large_file(
    spark: SparkSession, path: str, required: Sequence[str], most_record_bytes: int
) -> tuple[list[str], LargeFile]:
    """Return a file's header and its records as ``row_no`` and ``cells``."""
    fragments = read_file_fragments(
        spark, ensure_decompressed(spark, str(path)), CSV, most_record_bytes
    )
    if not fragments.count:
        raise CorruptFileError("file is empty")
    lines_df = fragments.rows.withColumn("text", F.ltrim("text", F.lit("\r\n")))
    header_df = lines_df.where("number = 0").select(F.col("text").alias("file_text"))
    header, reason = (
        _split_files(header_df, required).select("header", "reason").first()
    )
    if reason:
        raise CorruptFileError(reason)

    lines_df = lines_df.withColumn("cells", _split_cells(F.col("text")))
    max_cells, checksum = lines_df.agg(
        F.max(F.size("cells")), rows_checksum("number", "text")
    ).first()
    if max_cells > len(header):
        raise CorruptFileError(_TOO_MANY_CELLS_REASON)
    records = lines_df.where("number > 0").selectExpr("number - 1 AS row_no", "cells")
    return header, LargeFile(
        records, fragments.count - 1, f"{fragments.file_size}:{checksum}"
    )


def read_large_file(
    spark: SparkSession, path: str, most_record_bytes: int = MAX_RECORD_BYTES
) -> LargeFile:
    """Read one CSV file of any size, producing the same records and digest as ``open_files``.

    The file is read in parallel even if its cells contain line breaks. Raises ``CorruptFileError``
    for a file that ``check_files`` would reject.
    """
    header, file = _split_large_file(spark, path, REQUIRED_HEADERS, most_record_bytes)

    def extract_column(name: str) -> Column:
        index = header.index(name) if name in header else -1
        return null_to_empty_string(_unquote(F.get("cells", index))).alias(
            HEADERS[name]
        )

    return file._replace(
        records=file.records.select("row_no", *map(extract_column, HEADERS))
    )


def unpivot_large_file(
    spark: SparkSession, path: str, most_record_bytes: int = MAX_RECORD_BYTES
) -> tuple[DataFrame, DataFrame]:
    """Return the ``unpivot_cells`` and ``get_column_sizes`` results for one file of any size.

    Raises ``CorruptFileError`` if the file is corrupt.
    """
    header, file = _split_large_file(spark, path, (), most_record_bytes)
    deduped_header = [
        name if header.index(name) == index else None
        for index, name in enumerate(header)
    ]
    names_df = literal_column(spark, "column_name", list(dict.fromkeys(header)))
    cells_df = _zip_cells_with_header(
        file.records.withColumn("names", F.lit(deduped_header))
    )
    return cells_df, names_df.withColumn("record_count", F.lit(file.record_count))
