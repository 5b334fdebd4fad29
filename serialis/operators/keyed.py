"""Skew-tolerant helpers for per-key aggregations and joins."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from serialis.operators.salting import find_hot_keys, key_hash, salted_join

# Lets the aggregations in ``aggregate_colocated`` share one sort instead of sorting separately.
SORT_AGGREGATE_CONF = {"spark.sql.execution.useObjectHashAggregateExec": "false"}

_SKEW_JOIN_CONF_KEYS = (
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.skewJoin.enabled",
)


def _select_row_per_key(
    agg_func: str, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    struct_fields = ", ".join(f"`{name}`" for name in (*order_by, *value_cols))
    aggregated = df.groupBy(*keys).agg(
        F.expr(f"{agg_func}(struct({struct_fields})) AS picked")
    )
    return aggregated.select(*keys, "picked.*")


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key, ordered by ``order_by`` with nulls first.

    Uses an aggregation rather than a window, so each task shuffles only one row per key. All
    columns are shuffled, so select the ones you need beforehand.
    """
    return _select_row_per_key("min", df, keys, order_by)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key, ordered by ``order_by``; see ``first_per_key``."""
    return _select_row_per_key("max", df, keys, order_by)


def aggregate_colocated(
    aggregate: Callable[[DataFrame], DataFrame], df: DataFrame, key: str
) -> DataFrame:
    """Run ``aggregate(df)`` with one shuffle, given that all its groupings include ``key``.

    For keys with few rows, each aggregation step would reshuffle nearly all the data, so these are
    repartitioned by key once. Hot keys keep the per-step shuffles, which pre-aggregate their rows
    and spread them across tasks. Detecting hot keys triggers one eager pass over the key column.
    """
    hot_keys = find_hot_keys(df, [key])
    if not hot_keys:
        return aggregate(df.repartition(key))
    is_hot = key_hash([key]).isin(*hot_keys)
    non_skewed_df = df.where(~is_hot).repartition(key)
    return aggregate(non_skewed_df).unionByName(aggregate(df.where(is_hot)))


def skew_join(
    df: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on string or integer keys, splitting the hot keys of ``df`` across tasks.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from a
    shuffle. A side that was just aggregated on the join key is not reshuffled, which silently
    disables skew handling. Adding one bit of the key's hash to the join keys forces a shuffle on
    both sides. A side that turns out to be small is still broadcast.

    Batch joins fall back to ``salted_join`` if AQE skew handling is disabled in the session.
    """
    conf = df.sparkSession.conf
    skew_join_enabled = all(
        conf.get(name).lower() == "true" for name in _SKEW_JOIN_CONF_KEYS
    )
    if not skew_join_enabled and not df.isStreaming:
        return salted_join(df, other, keys, how)
    hash_bit = key_hash(keys) > 0
    left = df.withColumn("key_hash", hash_bit)
    right = other.withColumn("key_hash", hash_bit)
    return left.join(right, ["key_hash", *keys], how).drop("key_hash")


def semi_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose key occurs in ``other``; either side may have hot keys."""
    return skew_join(df, other.select(*keys).distinct(), keys, "left_semi")


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name."""
    return reduce(DataFrame.unionByName, tables)
