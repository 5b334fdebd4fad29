"""Helpers for building small tables and comparing results."""

from collections import Counter
from datetime import datetime

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from serialis.operators.journals import clean_rows
from serialis.plans.definitions import with_common_ctes
from serialis.sources.journal_csv import HEADERS
from serialis.sources.tables import SCHEMAS, table_path

CSV_HEADER = ",".join(HEADERS)
DEFAULT_TIMESTAMP = datetime(2025, 1, 1)


def _plain(value):
    if isinstance(value, float):
        return float(f"{value:.10g}")
    if isinstance(value, dict):
        return _plain(list(value.values()))
    return tuple(map(_plain, value)) if isinstance(value, (list, tuple)) else value


def to_multiset(rows):
    """Convert Spark, DuckDB or Python rows to a multiset of nested tuples."""
    return Counter(map(_plain, rows.collect() if hasattr(rows, "collect") else rows))


def values(df, column):
    """Return the sorted values of a column."""
    return sorted(row[0] for row in df.select(column).collect())


def connect_duckdb(data_dir):
    """Open a DuckDB connection with a view for each table."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.read_parquet(table_path(data_dir, table)).create_view(table)
    return connection


def select(connection, query):
    """Run a SQL query that may reference the job definitions' common CTEs."""
    return connection.execute(with_common_ctes(query)).fetchall()


def read_dicts(data_dir, table):
    return pq.read_table(table_path(data_dir, table)).to_pylist()


def make_arrow_table(table, rows):
    """Build an Arrow table with the named table's schema.

    IDs are sequential by default, source and upload numbers default to 1, and ``sent_at``
    and ``asked_at`` default to ``DEFAULT_TIMESTAMP``. Other missing fields are null.
    """
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
    defaults = {
        "source_no": 1,
        "upload_no": 1,
        "sent_at": DEFAULT_TIMESTAMP,
        "asked_at": DEFAULT_TIMESTAMP,
    }
    records = [
        defaults | {schema.names[0]: row_id} | row for row_id, row in enumerate(rows, 1)
    ]
    return pa.Table.from_pylist(records, schema)


def make_table_df(spark, table, *rows):
    return spark.createDataFrame(make_arrow_table(table, rows), SCHEMAS[table])


def make_df(spark, schema, rows):
    """Build a DataFrame from a DDL schema and row tuples."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def make_listing_df(spark, *rows):
    return clean_rows(make_table_df(spark, "journal_rows", *rows))


def make_numbered_rows(spark, count):
    """Generate raw journal rows, e.g. row 2500 has title "Title 2500" and ISSN 0002-5000."""
    row_id = F.col("id")
    columns = dict.fromkeys(
        StructType.fromDDL(SCHEMAS["journal_rows"]).names, F.lit(None)
    ) | {
        "row_id": row_id,
        "source_no": F.lit(1),
        "title": F.format_string("Title %d", row_id),
        "issn": F.format_string("%04d-%03d0", F.floor(row_id / 1000), row_id % 1000),
        "publisher": F.format_string("House %d", row_id % 100),
    }
    return (
        spark.range(count)
        .withColumns(columns)
        .to(StructType.fromDDL(SCHEMAS["journal_rows"]))
    )


def make_category_record(identifiers, categories, areas=("Health",), **extra_fields):
    """Build a category record, where ``categories`` is a list of (name, quartile) pairs."""
    entries = [{"id": name, "quartile": quartile} for name, quartile in categories]
    return {
        "identifiers": identifiers,
        "categories": entries,
        "areas": list(areas),
        **extra_fields,
    }


def make_csv_text(*titles):
    """Return well-formed journal CSV text with one record per title."""
    lines = [
        f"{title},1000-{i:04d},,English,House,No,CC0,No"
        for i, title in enumerate(titles)
    ]
    return "\n".join([CSV_HEADER, *lines])
