"""Handle join skew without adaptive query execution by detecting and salting only the hot keys."""

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from serialis.operators.sketches import find_frequent_values
from serialis.sources.workspace import materialize

# Join types for which replicating right-side rows does not change the result.
SALTABLE_JOINS = ("inner", "left", "left_semi", "left_anti")
# A key with fewer rows cannot cause a straggler task, regardless of its share of the data.
MIN_HOT_KEY_ROWS = 10_000
# Salt buckets hash to arbitrary tasks, so each must be a small fraction of a task's load.
_SALTS_PER_TASK = 16


def key_hash(keys: Sequence[str]) -> Column:
    """Hash string or integer key columns, independently of integer width."""
    return F.xxhash64(*[F.expr(f"string(`{key}`)") for key in keys])


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], min_rows: int = MIN_HOT_KEY_ROWS
) -> dict[int, int]:
    """Map the ``key_hash`` of each key with at least half a task's load to its number of salts.

    There are at most four hot keys per shuffle partition. Null is treated as a regular key.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    frequent_keys = find_frequent_values(
        df.select(key_hash(keys).alias("hash")), "hash", 0.5 / num_partitions
    )
    return {
        hash_value: math.ceil(count / total * num_partitions * _SALTS_PER_TASK)
        for hash_value, count, total in frequent_keys.collect()
        if count >= min_rows
    }


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    least_heavy_rows: int = MIN_HOT_KEY_ROWS,
) -> DataFrame:
    """Compute ``left.join(right, keys, how)``, spreading the hot keys of ``left`` across tasks.

    Hot key detection runs eagerly and takes one pass over the keys. Only rows of ``right`` with a
    hot key are replicated, once per salt. Falls back to a plain join if there are no hot keys.
    """
    if how not in SALTABLE_JOINS:
        raise ValueError(
            f"a {how} join cannot be salted; use one of {', '.join(SALTABLE_JOINS)}"
        )
    hot_keys = find_hot_keys(left, keys, least_heavy_rows)
    if not hot_keys:
        return left.join(right, list(keys), how)

    hot_key_table = pa.table(
        {"key_hash": list(hot_keys), "salts": list(hot_keys.values())}
    )
    salt_counts = F.broadcast(left.sparkSession.createDataFrame(hot_key_table))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.withColumn("key_hash", key_hash(keys)).join(
            salt_counts, "key_hash", "left"
        )
        return (
            joined.fillna({"salts": 1})
            .withColumn("salt", salt)
            .drop("key_hash", "salts")
        )

    # Salt by row position so that duplicate rows are spread too. Materialize first so that a
    # retried task reads the rows in the same order.
    salted_left = add_salt(
        materialize(left), F.pmod(F.xxhash64(F.monotonically_increasing_id()), "salts")
    )
    replicated_right = add_salt(
        right, F.explode(F.sequence(F.lit(0), F.col("salts") - 1))
    )
    return salted_left.join(replicated_right, [*keys, "salt"], how).drop("salt")
