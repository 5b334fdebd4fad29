"""Incrementally update the catalogue as files arrive, rebuilding only the affected journals."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from serialis.functions.text import null_to_empty_array
from serialis.operators.journals import (
    FIELDS_SCHEMA,
    clean_rows,
    get_first_versions,
    filter_valid_ids,
)
from serialis.operators.keyed import last_per_key, union_all, semi_join
from serialis.operators.ordering import composite_sort_key
from serialis.operators.records import usable
from serialis.operators.subjects import BY_ID_STRING
from serialis.sources import category_json, journal_csv
from serialis.sources.tables import RECORD_SCHEMA
from serialis.sources.workspace import materialize
from serialis.stores.skipping import build_key_pushdown_filter
from serialis.stores.store import Commit
from serialis.streaming.following import StreamingStore
from serialis.streaming.winners import to_changelog

_JOURNAL_SCHEMA = (
    "journal_ids string, title string, languages array<string>, publisher string, seal boolean, "
    "license string, apc boolean, categories array<struct<id string, quartile string>>, "
    "areas array<string>, source_no int, category_source_no int"
)
_FILE_PARSERS = {"journal": journal_csv, "category": category_json}
# Each table's lookup key, which is also its sort key to enable data skipping.
_LOOKUP_KEYS = {
    "listing": "journal_ids",
    "journal_keys": "ids_key",
    "catalog": "journal_ids",
}


def _get_latest_versions(catalog_df: DataFrame) -> DataFrame:
    return last_per_key(catalog_df, ["journal_ids"], ["batch_no"]).select(
        *catalog_df.columns
    )


class IncrementalCatalog(StreamingStore):
    """A catalogue maintained from two file streams: ``follow(journal_files, category_files)``.

    After every batch it matches a full rebuild from all files so far, regardless of arrival order.
    A journal is *affected* if the batch contains one of its rows, or adds or removes a ranking
    record under one of its join keys. The latter are found through a reverse index from join keys
    to journals. Rows of unaffected journals are not joined, aggregated or written.
    """

    TABLES = {
        "listing": f"source_no int, row_id decimal(38, 0), {FIELDS_SCHEMA}",
        "journal_keys": "ids_key string, journal_ids string",
        "editions": "source_no int, upload_no int",
        "records": (
            "source_no int, upload_no int, record_id decimal(38, 0), ids_key string, "
            f"{RECORD_SCHEMA}"
        ),
        "catalog": f"batch_no bigint, {_JOURNAL_SCHEMA}",
        "changes": f"batch_no bigint, change int, {_JOURNAL_SCHEMA}",
        "quarantine": (
            "file_kind string, file_id bigint, source_no int, reason string, file_text string"
        ),
    }

    def partition_name(self, table: str) -> Column | None:
        return (
            F.concat_ws("_", "source_no", "upload_no") if table == "records" else None
        )

    def condense(self, table: str, df: DataFrame) -> DataFrame:
        df = _get_latest_versions(df) if table == "catalog" else df
        return df.orderBy(_LOOKUP_KEYS[table]) if table in _LOOKUP_KEYS else df

    def prepare(self, journal_files: DataFrame, category_files: DataFrame) -> DataFrame:
        journals_df = journal_files.withColumn("file_kind", F.lit("journal"))
        categories_df = category_files.withColumn("file_kind", F.lit("category"))
        return journals_df.unionByName(categories_df, allowMissingColumns=True)

    def apply(self, batch_df: DataFrame, commit: Commit) -> None:
        parsed = {
            kind: materialize(
                parser.open_files(
                    batch_df.where(F.col("file_kind") == kind)
                ).withColumn(
                    "file_text", F.when(F.isnotnull("reason"), F.col("file_text"))
                )
            )
            for kind, parser in _FILE_PARSERS.items()
        }
        columns = commit.read("quarantine").columns
        rejected_dfs = (
            df.where(F.isnotnull("reason")).select(columns) for df in parsed.values()
        )
        commit.append("quarantine", union_all(rejected_dfs))

        batch_ids_df = self._add_rows(parsed["journal"], commit)
        changed_keys_df = materialize(
            self._switch_editions(parsed["category"], commit).distinct()
        )
        reranked_ids_df = self._stored(commit, "journal_keys", changed_keys_df).select(
            "journal_ids"
        )
        self._redo(materialize(batch_ids_df.union(reranked_ids_df).distinct()), commit)

    def _stored(self, commit: Commit, table: str, keys_df: DataFrame) -> DataFrame:
        """Read the rows of a table whose key appears in the single-column ``keys_df``."""
        pruned_df = commit.read(table).where(
            build_key_pushdown_filter(keys_df, *keys_df.columns)
        )
        return semi_join(pruned_df, keys_df, keys_df.columns)

    def _append(self, commit: Commit, table: str, df: DataFrame) -> DataFrame:
        return commit.append(table, df.sortWithinPartitions(_LOOKUP_KEYS[table]))

    def _add_rows(self, parsed_df: DataFrame, commit: Commit) -> DataFrame:
        """Append the rows of parsed journal files and return their ``journal_ids``.

        Resent files need no deduplication: their rows sort after the originals and have no effect.
        """
        df = filter_valid_ids(
            clean_rows(journal_csv.records_in(parsed_df, "source_no", "file_id"))
        )
        df = df.withColumn(
            "row_id", composite_sort_key(F.col("file_id"), F.col("row_no"))
        )
        return self._append(commit, "listing", df).select("journal_ids")

    def _switch_editions(self, parsed_df: DataFrame, commit: Commit) -> DataFrame:
        """Advance each source to its latest edition; return keys of added and removed records."""
        incoming = (
            parsed_df.where(F.isnull("reason"))
            .groupBy("source_no")
            .agg(F.max("upload_no"))
        )
        # Safe to collect: both have only one row per source.
        previous = dict(commit.read("editions").collect())
        incoming = dict(incoming.collect())
        latest = dict(sorted([*previous.items(), *incoming.items()]))
        stale_sources = [
            source for source, edition in previous.items() if latest[source] > edition
        ]
        removed_df = commit.read("records").where(
            F.col("source_no").isin(stale_sources)
        )

        partitions = {f"{source}_{edition}" for source, edition in latest.items()}
        current_df = parsed_df.where(self.partition_name("records").isin(partitions))
        records_df = usable(
            category_json.records_in(current_df, "source_no", "upload_no", "file_id")
        )
        sort_key = composite_sort_key(F.col("file_id"), F.col("record_id"))
        added_df = commit.append(
            "records", records_df.withColumn("record_id", sort_key).orderBy("ids_key")
        )
        commit.keep_partitions("records", partitions)
        if latest != previous:
            editions = pa.table(
                {"source_no": list(latest), "upload_no": list(latest.values())}
            )
            commit.replace("editions", self.spark.createDataFrame(editions).coalesce(1))
        return added_df.select("ids_key").union(removed_df.select("ids_key"))

    def _rebuilt(self, affected_df: DataFrame, commit: Commit) -> DataFrame:
        keys_df = BY_ID_STRING.keys_of(affected_df).select("ids_key")
        subjects_df = BY_ID_STRING.choose(
            affected_df, self._stored(commit, "records", keys_df)
        )
        subjects_df = subjects_df.withColumnRenamed("source_no", "category_source_no")
        journals_df = get_first_versions(
            self._stored(commit, "listing", affected_df), kept=["source_no"]
        )
        array_cols = {
            name: null_to_empty_array(name) for name in ("categories", "areas")
        }
        return journals_df.join(subjects_df, "journal_ids", "left").withColumns(
            array_cols
        )

    def _redo(self, affected_df: DataFrame, commit: Commit) -> None:
        """Rebuild the affected journals and upsert those that are new or changed."""
        existing_df = _get_latest_versions(
            self._stored(commit, "catalog", affected_df)
        ).drop("batch_no")
        journal_struct = F.struct(*existing_df.columns)
        joined_df = (
            self._rebuilt(affected_df, commit)
            .select("journal_ids", journal_struct.alias("new"))
            .join(
                existing_df.select("journal_ids", journal_struct.alias("old")),
                "journal_ids",
                "left",
            )
        )
        changed_df = joined_df.where(~F.col("new").eqNullSafe(F.col("old")))
        changed_df = materialize(
            changed_df.withColumn("batch_no", F.lit(commit.version + 1))
        )

        commit.append(
            "changes", to_changelog(changed_df, F.col("old"), F.col("new"), "batch_no")
        )
        self._append(commit, "catalog", changed_df.select("batch_no", "new.*"))
        inserted_ids_df = changed_df.where(F.isnull("old")).select("journal_ids")
        self._append(commit, "journal_keys", BY_ID_STRING.keys_of(inserted_ids_df))

    def journals(self) -> DataFrame:
        """Return the current catalogue, with the sources of each journal's fields and subjects."""
        return _get_latest_versions(self.read("catalog")).drop("batch_no")

    def changes(self, after_batch: int = 0) -> DataFrame:
        """Return the retractions (``change`` -1) and insertions (1) after ``after_batch``."""
        return self.read("changes").where(F.col("batch_no") > after_batch)

    def quarantine(self) -> DataFrame:
        """Return the rejected files with their rejection reason and raw text."""
        return self.read("quarantine").distinct()
