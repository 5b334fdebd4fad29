"""Corpus table readers, and bounded-cost lookup and sampling helpers for large tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from serialis.operators.keyed import skew_join
from serialis.sources.tables import table_path
from serialis.sources.workspace import materialize

MAX_BROADCAST_BYTES = 64 << 20


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read ``documents``, ``labels``, ``pages``, ``embeddings`` or ``conversations``."""
    return spark.read.parquet(table_path(data_dir, table))


def read_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Read ``doc_id`` and ``label_col`` (``quality`` or ``toxic``), aliased to ``label``."""
    return read_corpus(spark, data_dir, "labels").select(
        "doc_id", F.col(label_col).alias("label")
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Join a wide DataFrame with a narrow lookup table that has one row per join key.

    The lookup table is materialized and its size estimated. A small table is broadcast to avoid
    shuffling the wide rows; otherwise both sides are shuffled and hot keys are split.
    """
    lookup_df = materialize(lookup_df)
    size_bytes = (
        lookup_df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    )
    if size_bytes <= max_broadcast_bytes:
        return df.join(F.broadcast(lookup_df), key, how)
    return skew_join(df, lookup_df, [key], how)


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` rows deterministically, using the hash of ``key``."""
    row_count = df.count()
    if row_count <= max_rows:
        return df
    unit_hash = F.xxhash64(key) / 2.0**64 + 0.5
    # Pre-filter to keep the final merge of each task's top rows small.
    return (
        df.where(unit_hash < (1.1 * max_rows + 100) / row_count)
        .orderBy(unit_hash, key)
        .limit(max_rows)
    )


def sample_labelled_texts(
    documents: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Return ``text`` and ``label`` for a sample of up to ``max_rows`` labelled ``doc_id`` values.

    Labels other than 0 and 1, including null, are dropped. A document with both labels gets 1.
    """
    valid_labels = labels.select("doc_id", F.col("label").cast("int")).where(
        F.col("label").isin(0, 1)
    )
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    sample = bounded_sample(valid_labels, "doc_id", max_rows)
    return lookup_join(documents.select("doc_id", "text"), sample, "doc_id").drop(
        "doc_id"
    )
