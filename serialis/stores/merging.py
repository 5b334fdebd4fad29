"""Upsert incremental batches into a bucketed table to track each journal's latest version."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from serialis.functions.identifiers import is_journal_id
from serialis.operators.journals import (
    FIELDS_SCHEMA,
    RECENCY_COLUMNS,
    clean_rows,
    filter_valid_ids,
)
from serialis.operators.keyed import last_per_key
from serialis.sources.workspace import materialize, releasing_steps
from serialis.stores.bucketed import BucketedTable
from serialis.stores.skipping import build_key_pushdown_filter

_ROW_SCHEMA = f"source_no int, {FIELDS_SCHEMA}, row_id bigint, updated_at timestamp_ntz"
_MERGE_KEYS = ["source_no", "journal_ids"]


def _recency_key(df: DataFrame) -> Column:
    return F.struct(*(df[name] for name in RECENCY_COLUMNS))


class _QuarantineTable(BucketedTable):
    SCHEMA = _ROW_SCHEMA
    KEY = "row_id"

    def add(self, df: DataFrame) -> None:
        self.create()
        # Ids increase in arrival order, so the range filter skips files from earlier batches.
        min_id, max_id = df.agg(F.min("row_id"), F.max("row_id")).first()
        if min_id is not None:
            existing_df = self.read().where(F.col("row_id").between(min_id, max_id))
            self.append(df.join(existing_df, "row_id", "left_anti"))


class LatestJournals(BucketedTable):
    """The latest row per source and journal; rows without a valid id are quarantined.

    A merge appends only rows newer than the stored ones, and reads deduplicate to the latest
    version. Both operate per bucket, so stored rows are never shuffled. Merges are independent of
    batch order and idempotent, even when replaying a batch that failed midway.
    """

    SCHEMA = _ROW_SCHEMA
    KEY = "journal_ids"

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        location: str | None = None,
        buckets: int | None = None,
    ):
        super().__init__(spark, name, location, buckets)
        quarantine_path = self.folder.path("quarantine")
        self._quarantine = _QuarantineTable(
            spark, f"{name}_quarantine", quarantine_path, self.buckets
        )

    def merge(self, batch_df: DataFrame) -> None:
        """Upsert a batch of raw rows: insert new journals and supersede older versions."""
        self.create()
        listing_df = clean_rows(batch_df).select(*self.read().columns)
        self._quarantine.add(listing_df.where(~is_journal_id("journal_ids")))
        with releasing_steps():
            updates_df = materialize(
                last_per_key(filter_valid_ids(listing_df), _MERGE_KEYS, RECENCY_COLUMNS)
            )
            existing_df = self.read().where(
                build_key_pushdown_filter(updates_df, "journal_ids")
            )
            key_conditions = [
                updates_df[key] == existing_df[key] for key in _MERGE_KEYS
            ]
            is_stale = [
                *key_conditions,
                _recency_key(updates_df) <= _recency_key(existing_df),
            ]
            self.append(updates_df.join(existing_df, is_stale, "left_anti"))

    def journals(self) -> DataFrame:
        """Return the latest row for each source and journal."""
        stored_df = self.read()
        return last_per_key(stored_df, _MERGE_KEYS, RECENCY_COLUMNS).select(
            *stored_df.columns
        )

    def condensed(self) -> DataFrame:
        return self.journals()

    def quarantine(self) -> DataFrame:
        """Return the rows quarantined for lacking a valid id, without duplicates."""
        return self._quarantine.read()
