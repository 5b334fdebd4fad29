"""Table content checksums that can be computed in parallel.

Checksums are sums of row hashes, so they are independent of row order and partitioning. Their 128
bits are enough to distinguish input datasets, but they are not cryptographically secure.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from serialis.functions.text import ColumnOrName

_SEEDS = (1, 2)
_SUM_TYPE = "decimal(38, 0)"


def _row_hash(seed: int, *columns: ColumnOrName) -> Column:
    return F.xxhash64(F.lit(seed), *columns).cast(_SUM_TYPE)


def _zero() -> Column:
    return F.lit(0).cast(_SUM_TYPE)


def rows_checksum(*columns: ColumnOrName) -> Column:
    """Return an aggregate expression that checksums the given columns over all rows."""
    hash_sums = [
        F.coalesce(F.sum(_row_hash(seed, *columns)), _zero()) for seed in _SEEDS
    ]
    return F.concat_ws(":", *hash_sums)


def array_checksum(items: ColumnOrName) -> Column:
    """Return the equivalent of ``rows_checksum`` over an array's (``bigint`` index, item) pairs."""

    def sum_hashes(seed: int) -> Column:
        hashes = F.transform(
            items, lambda item, index: _row_hash(seed, index.cast("bigint"), item)
        )
        return F.aggregate(hashes, _zero(), lambda acc, item_hash: acc + item_hash)

    return F.concat_ws(":", *map(sum_hashes, _SEEDS))
