"""Parser for category rankings. Each input file is one JSON array of records, or JSON Lines."""

import uuid
from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from serialis.functions.checksums import array_checksum, rows_checksum
from serialis.sources.archives import (
    INVALID_JSON_LINES_REASON,
    is_json_lines,
    ensure_decompressed,
)
from serialis.sources.large_files import (
    JSON_ARRAY,
    JSON_LINES,
    MAX_RECORD_BYTES,
    CorruptFileError,
    LargeFile,
    read_file_fragments,
)
from serialis.sources.tables import RECORD_SCHEMA
from serialis.sources.workspace import materialize_and_count

# Spark parses a single object as a one-element array and ignores anything after the first value.
# To detect both, wrap the text in a list that ends with a sentinel. The list's key and the sentinel
# are a random token that no input can know, so if the list holds exactly one array followed by the
# sentinel, the text was exactly that array.
_SENTINEL = f"s{uuid.uuid4().hex}"
_ENVELOPE = (f'{{"{_SENTINEL}": [', f', [{{"areas": ["{_SENTINEL}"]}}]]}}')
_INVALID_RECORDS_REASON = "not a JSON array of records"
_STRICT_JSON_OPTIONS = {
    "columnNameOfCorruptRecord": "corrupt",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def _parse_with_envelope(record_schema: str) -> Column:
    wrapped = F.concat(F.lit(_ENVELOPE[0]), "file_text", F.lit(_ENVELOPE[1]))
    schema = f"{_SENTINEL} array<array<struct<{record_schema}>>>, corrupt string"
    return F.from_json(wrapped, schema, _STRICT_JSON_OPTIONS)


def _any_value(records: Column, predicate: Callable[[Column], Column]) -> Column:
    def has_match(record: Column) -> Column:
        arrays = (
            record.identifiers,
            record.categories.id,
            record.categories.quartile,
            record.areas,
        )
        return reduce(or_, (F.exists(values, predicate) for values in arrays))

    return F.exists(records, has_match)


def _has_nested_values(records: Column) -> Column:
    """Check for objects or arrays in string fields, which Spark would read as raw JSON text."""
    variant_records = F.get(
        _parse_with_envelope(RECORD_SCHEMA.replace("string", "variant"))[_SENTINEL], 0
    )
    looks_nested = _any_value(
        records, lambda text: text.startswith("{") | text.startswith("[")
    )
    is_nested = _any_value(
        variant_records, lambda value: F.schema_of_variant(value).contains("<")
    )
    return F.when(looks_nested, is_nested)


def _with_rejection_reason(files: DataFrame) -> DataFrame:
    records = F.get(_SENTINEL, 0)
    sentinel = F.get(F.get(F.get(_SENTINEL, 1), 0)["areas"], 0)
    is_corrupt = (
        F.isnotnull("corrupt") | ~sentinel.eqNullSafe(_SENTINEL) | records.isNull()
    )
    reason = (
        F.when(F.isnull("file_text"), "file not found or unreadable")
        .when(F.col("file_text").rlike(r"\A[ \t\r\n]*+\z"), "file is empty")
        .when(
            is_corrupt | F.exists(records, F.isnull) | _has_nested_values(records),
            _INVALID_RECORDS_REASON,
        )
    )
    parsed_df = files.select(
        "*", F.inline_outer(F.array(_parse_with_envelope(RECORD_SCHEMA)))
    )
    validated_df = parsed_df.withColumn("reason", reason)
    return validated_df.withColumn("records", F.when(F.isnull("reason"), records))


def open_files(files: DataFrame) -> DataFrame:
    """Parse files, adding the ``check_files`` columns, ``records`` and ``digest``.

    ``records`` is the input to ``records_in``. The digest of a valid file depends only on its
    records, not on their formatting.
    """
    record_count = F.array_size("records").cast("long").alias("record_count")
    checksum = array_checksum(F.transform("records", lambda record: F.to_json(record)))
    digest = F.when(F.isnull("reason"), checksum).otherwise(F.sha2("file_text", 256))
    parsed_df = _with_rejection_reason(files)
    return parsed_df.select(
        *files.columns, record_count, "reason", "records", digest.alias("digest")
    )


def check_files(files: DataFrame) -> DataFrame:
    """Validate each ``file_text``, adding either a rejection ``reason`` or its ``record_count``."""
    return open_files(files).drop("records", "digest")


def records_in(parsed_df: DataFrame, *kept: str) -> DataFrame:
    """Explode valid parsed files into records, with the zero-based position as ``record_id``."""
    records = parsed_df.select(
        *kept, F.posexplode("records").alias("record_id", "record")
    )
    return records.select(*kept, "record_id", "record.*")


def read_large_file(
    spark: SparkSession, path: str, most_record_bytes: int = MAX_RECORD_BYTES
) -> LargeFile:
    """Read one JSON file of any size, producing the same records and digest as ``open_files``.

    The file is read in parallel regardless of its formatting. Raises ``CorruptFileError`` for a
    file that ``check_files`` would reject.
    """
    is_jsonl = is_json_lines(str(path))
    fragment_no = F.col("number")
    syntax, reason = (
        (JSON_LINES, INVALID_JSON_LINES_REASON)
        if is_jsonl
        else (JSON_ARRAY, _INVALID_RECORDS_REASON)
    )
    fragments = read_file_fragments(
        spark, ensure_decompressed(spark, str(path)), syntax, most_record_bytes
    )
    if fragments.has_byte_order_mark or (
        fragments.ends_with_separator and not is_jsonl
    ):
        raise CorruptFileError(reason)

    # The first and last fragments of an array already include the file's outer brackets.
    prefix = F.when((fragment_no > 0) | is_jsonl, "[")
    suffix = F.when((fragment_no < fragments.count - 1) | is_jsonl, "]")
    array_text = F.concat_ws("", prefix, "text", suffix).alias("file_text")
    parsed_df = _with_rejection_reason(
        fragments.rows.select(fragment_no.alias("record_id"), array_text)
    )
    min_records = int(is_jsonl or fragments.count > 1)
    is_valid = F.nvl(F.array_size("records").between(min_records, 1), F.lit(False))
    parsed_df, invalid_count = materialize_and_count(
        parsed_df.select("record_id", "records"), ~is_valid
    )
    if invalid_count:
        raise CorruptFileError(reason)

    records = parsed_df.select("record_id", F.explode("records").alias("record"))
    stats_df = records.agg(
        F.count("*"), rows_checksum("record_id", F.to_json("record"))
    )
    return LargeFile(records.select("record_id", "record.*"), *stats_df.first())
