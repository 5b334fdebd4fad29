"""Data skipping and predicate pushdown for key lookups on large Parquet tables sorted by key."""

from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from serialis.operators.keyed import union_all

# Parquet keeps min/max statistics per page and row group, so smaller ones allow finer skipping.
SMALL_PAGE_OPTIONS = {
    "parquet.page.row.count.limit": "500",
    "parquet.block.size": str(32 << 20),
}
# Up to this many keys are pushed down as literals; larger key sets fall back to range filters.
MAX_PUSHDOWN_KEYS = 256
MAX_PUSHDOWN_RANGES = 32
# Maximum number of scans to split the pushed-down keys of a bucketed table across.
_MAX_SCANS = 16

# Key grouping levels, from coarse to fine: strings by prefix, integers by their high bits.
_PREFIX_LENGTHS = (0, 1, 2, 3, 4, 6, 8, 10, 12, 14, 16, 20)
_SHIFT_BITS = (63, 48, 40, 32, 28, 24, 20, 16, 12, 8)


def bloom_filter_options(column: str) -> dict[str, str]:
    """Return write options for a Bloom filter, which skips row groups that min/max stats cannot."""
    return {
        f"parquet.bloom.filter.enabled#{column}": "true",
        "parquet.bloom.filter.adaptive.enabled": "true",
    }


def _build_values_filter(column: str, values: Sequence) -> Column:
    # Parquet skips pages per equality predicate, but prunes a long IN list only by its min/max.
    if len(values) < 2:
        return F.col(column) == values[0] if values else F.lit(False)
    middle = len(values) // 2
    return _build_values_filter(column, values[:middle]) | _build_values_filter(
        column, values[middle:]
    )


def _build_ranges_filter(column: Column, ranges: Sequence[tuple]) -> Column:
    # Check each half's overall bounds first, so evaluating a row costs only a binary search.
    if not ranges:
        return F.lit(False)
    in_bounds = column.between(ranges[0][0], ranges[-1][1])
    middle = len(ranges) // 2
    if not middle:
        return in_bounds
    return in_bounds & (
        _build_ranges_filter(column, ranges[:middle])
        | _build_ranges_filter(column, ranges[middle:])
    )


def compute_covering_ranges(
    df: DataFrame, key: str, max_ranges: int = MAX_PUSHDOWN_RANGES
) -> list[tuple]:
    """Return up to ``max_ranges`` sorted (min, max) pairs covering every string or integer ``key``.

    Keys are grouped by the longest prefix that keeps the group count within the limit, so gaps
    between key clusters are excluded. Null keys are ignored.
    """
    if max_ranges < 2:
        raise ValueError("negative and positive keys need a range each")
    if isinstance(df.schema[key].dataType, StringType):
        prefixes = [F.substring("key", 1, length) for length in _PREFIX_LENGTHS]
    else:
        prefixes = [
            F.shiftright(F.col("key").cast("bigint"), bits) for bits in _SHIFT_BITS
        ]
    keys_df = df.select(F.col(key).alias("key")).dropna()
    # Approximate counts eliminate levels with far too many groups. The group bounds at the finest
    # remaining level then represent all keys, both at that level and at every coarser one.
    counts = keys_df.agg(
        *(F.approx_count_distinct(prefix, 0.1) for prefix in prefixes)
    ).first()
    prefixes = [
        prefix for prefix, count in zip(prefixes, counts) if count <= 2 * max_ranges
    ]
    bounds_df = keys_df.groupBy(prefixes[-1]).agg(
        F.array(F.min("key"), F.max("key")).alias("ends")
    )
    groups_df = (
        bounds_df.select(F.explode("ends").alias("key"))
        .select("key", F.posexplode(F.array(*prefixes)).alias("level", "beginning"))
        .groupBy("level", "beginning")
        .agg(F.min("key").alias("lowest"), F.max("key").alias("highest"))
    )
    # Collect enough rows to detect the first level that exceeds max_ranges.
    coarsest_groups = groups_df.orderBy("level", "lowest").take(
        len(prefixes) * max_ranges + 1
    )
    ranges = []
    for _, level_groups in groupby(coarsest_groups, lambda group: group.level):
        level_ranges = [(group.lowest, group.highest) for group in level_groups]
        if len(level_ranges) > max_ranges:
            break
        ranges = level_ranges
    return ranges


def build_key_pushdown_filter(
    lookup_df: DataFrame, key: str, max_keys: int = MAX_PUSHDOWN_KEYS
) -> Column:
    """Build a scan filter that matches at least the rows whose ``key`` occurs in ``lookup_df``.

    Small key sets become equality predicates, enabling Parquet page skipping and bucket pruning.
    Larger sets use ``compute_covering_ranges``, which works best on clustered keys, as is common
    within one batch. The filter allows false positives, so it does not replace the join.
    """
    key_rows = lookup_df.select(key).distinct().take(max_keys + 1)
    if len(key_rows) <= max_keys:
        return _build_values_filter(key, [value for (value,) in key_rows])
    return _build_ranges_filter(F.col(key), compute_covering_ranges(lookup_df, key))


def fetch_rows_by_key(
    table_df: DataFrame, lookup_df: DataFrame, key: str, buckets: int
) -> DataFrame:
    """Return rows whose ``key`` occurs in ``lookup_df`` from a bucketed table with few rows per key.

    A scan reads one page per key in every bucket it touches, and Bloom filters only help if they
    exclude all of its keys. Small key sets are therefore grouped by bucket into separate scans.
    """
    keys_df = lookup_df.select(key).dropna().distinct()
    key_rows = keys_df.select(F.pmod(F.hash(key), F.lit(buckets)), key).take(
        MAX_PUSHDOWN_KEYS + 1
    )
    if len(key_rows) > MAX_PUSHDOWN_KEYS:
        candidates_df = table_df.where(
            _build_ranges_filter(F.col(key), compute_covering_ranges(keys_df, key))
        )
        return candidates_df.join(keys_df, key, "left_semi")
    values = [value for _, value in sorted(key_rows)]
    chunk_size = -(-len(key_rows) // _MAX_SCANS) or 1
    chunks = (
        values[start : start + chunk_size]
        for start in range(0, len(values) or 1, chunk_size)
    )
    return union_all(
        table_df.where(_build_values_filter(key, chunk)).coalesce(1) for chunk in chunks
    )
