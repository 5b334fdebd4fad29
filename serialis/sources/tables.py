"""Schemas and readers for the jobs' Parquet input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Schema of a single record from a ranking service.
RECORD_SCHEMA = (
    "identifiers array<string>, categories array<struct<id string, quartile string>>, "
    "areas array<string>"
)

SCHEMAS = {
    "journal_rows": (
        "row_id bigint, source_no int, title string, issn string, eissn string, "
        "languages string, publisher string, seal string, license string, apc string, "
        "article_count bigint, review_weeks int, updated_at timestamp_ntz"
    ),
    "category_records": f"record_id bigint, source_no int, {RECORD_SCHEMA}",
    "journal_files": "file_id bigint, source_no int, sent_at timestamp_ntz, file_text string",
    "category_files": (
        "file_id bigint, source_no int, upload_no int, sent_at timestamp_ntz, file_text string"
    ),
    "journal_triples": "subject string, predicate string, object_value string",
    "category_store": (
        "row_no bigint, internal_id string, journal_ids string, category string, "
        "quartile string, area string"
    ),
    "lookup_requests": "request_id bigint, lookup_id string, asked_at timestamp_ntz",
    "saved_searches": (
        "search_id bigint, search_kind string, phrase string, areas array<string>, "
        "categories array<string>, quartiles array<string>, licenses array<string>"
    ),
}


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a table in a data folder."""
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one of the ``SCHEMAS`` tables from a data folder."""
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(data_dir, table))


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    return spark.sql(f"SELECT inline(CAST(array() AS array<struct<{schema}>>)) LIMIT 0")


def literal_column(spark: SparkSession, name: str, values: list[str]) -> DataFrame:
    """Create a single-column DataFrame from a short list of strings."""
    values_array = F.lit(values).cast("array<string>")
    return spark.range(1, numPartitions=1).select(F.explode(values_array).alias(name))


def literal_row(spark: SparkSession, **cells: object) -> DataFrame:
    """Create a single-row DataFrame from literal values."""
    columns = [F.lit(value).alias(name) for name, value in cells.items()]
    return spark.range(1, numPartitions=1).select(*columns)
