"""A persistent inverted index for substring search on listing titles and publishers."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from serialis.functions.checksums import rows_checksum
from serialis.functions.text import null_to_empty_string
from serialis.operators import anchors, trigrams
from serialis.operators.keyed import skew_join
from serialis.sources.tables import literal_column, literal_row
from serialis.sources.workspace import materialize, releasing_steps, using_settings
from serialis.stores.skipping import SMALL_PAGE_OPTIONS, build_key_pushdown_filter
from serialis.stores.store import Commit, Snapshot, Store

SEARCHED_FIELDS = ("title", "publisher")

# Size of the ID range that ``monotonically_increasing_id`` reserves for each task.
_IDS_PER_TASK = 2**33
# Building posting lists sorts one row per n-gram, which is far more data than the input texts. To
# limit task size, texts are stored in row groups of whole blocks and each task reads only a few.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.row.count.limit": str(2 * trigrams.BLOCK_SIZE)
}
_SMALL_PARTITIONS_CONF = {"spark.sql.files.maxPartitionBytes": "512k"}
_SORT_ORDERS = {
    "dictionary": ["term"],
    "postings": ["gram", "block"],
    "common_anchors": ["anchor"],
    "anchors": ["anchor", "text_id"],
    "texts": ["text_id"],
    "rows": ["text_id", "row_id"],
}


def _find_trigram_candidates(snapshot: Snapshot, queries_df: DataFrame) -> DataFrame:
    terms_df = trigrams.extract_query_terms(queries_df)
    dictionary_df = snapshot.read("dictionary").where(
        build_key_pushdown_filter(terms_df, "term")
    )
    selected_df = materialize(trigrams.select_posting_lists(terms_df, dictionary_df))
    grams_df = selected_df.select(F.explode("grams").alias("gram"))
    postings_df = snapshot.read("postings").where(
        build_key_pushdown_filter(grams_df, "gram")
    )
    return trigrams.candidates(selected_df, postings_df)


def _find_anchor_candidates(snapshot: Snapshot, queries_df: DataFrame) -> DataFrame:
    anchor_df = materialize(anchors.extract_query_anchors(queries_df))
    freq_df = snapshot.read("common_anchors").where(
        build_key_pushdown_filter(anchor_df, "anchor")
    )
    rarest_df = materialize(anchors.select_rarest_anchors(anchor_df, freq_df))
    postings_df = snapshot.read("anchors").where(
        build_key_pushdown_filter(rarest_df, "anchor")
    )
    return anchors.find_candidates(rarest_df, postings_df)


class TextIndex(Store):
    """Trigram posting lists over the distinct lower-cased titles and publishers of each upload.

    Each upload is indexed independently and appended. A search reads the dictionary, the posting
    lists, the candidate texts and finally their rows. Each table is sorted by its lookup key, so a
    rare phrase reads only a few pages of each. Long phrases use anchor frequencies and posting
    lists instead (see ``anchors``), which yield far fewer candidates.
    """

    TABLES = {
        "uploads": "checksum string, last_text_id bigint",
        "dictionary": "term string, gram string, texts bigint",
        "postings": "gram string, block bigint, places array<smallint>",
        "common_anchors": "anchor bigint, texts bigint",
        "anchors": "anchor bigint, text_id bigint",
        "texts": "text_id bigint, text string",
        "rows": "text_id bigint, field_name string, row_id bigint, journal_ids string",
    }
    COMPRESSION = "zstd"

    def condense(self, table: str, df: DataFrame) -> DataFrame:
        if table == "dictionary":
            df = df.groupBy("term", "gram").agg(F.sum("texts").alias("texts"))
        return df.orderBy(*_SORT_ORDERS[table]) if table in _SORT_ORDERS else df

    def compact(self) -> None:
        with using_settings(self.spark, SMALL_PAGE_OPTIONS):
            super().compact()

    def add(self, listing_df: DataFrame) -> bool:
        """Index the rows of a listing and return whether the upload was new.

        Duplicate uploads are detected by a content checksum that ignores row order. No existing
        data is read except the ``uploads`` table.
        """
        lowered = [
            F.lower(null_to_empty_string(field)).alias(field)
            for field in SEARCHED_FIELDS
        ]
        df = listing_df.select(F.col("row_id").cast("bigint"), "journal_ids", *lowered)
        (checksum,) = df.agg(rows_checksum(*df.columns)).first()
        upload_aggs = F.bool_or(F.col("checksum") == checksum), F.max("last_text_id")
        is_duplicate, last_text_id = self.read("uploads").agg(*upload_aggs).first()
        if is_duplicate:
            return False
        first_text_id = ((last_text_id or 0) // _IDS_PER_TASK + 1) * _IDS_PER_TASK
        unpivoted_df = df.unpivot(["row_id", "journal_ids"], None, "field_name", "text")
        with using_settings(self.spark, SMALL_PAGE_OPTIONS), self.commit() as commit:
            last_text_id = self._index(unpivoted_df, first_text_id, commit)
            upload_df = literal_row(
                self.spark, checksum=checksum, last_text_id=last_text_id
            )
            commit.append("uploads", upload_df)
        return True

    def _index(
        self, unpivoted_df: DataFrame, first_text_id: int, commit: Commit
    ) -> int | None:
        def append_sorted(table: str, df: DataFrame) -> DataFrame:
            return commit.append(table, df.orderBy(*_SORT_ORDERS[table]))

        metrics = Observation()
        text_id = F.monotonically_increasing_id() + first_text_id
        distinct_df = (
            unpivoted_df.select("text").distinct().withColumn("text_id", text_id)
        )
        with using_settings(self.spark, _SMALL_ROW_GROUP_OPTIONS):
            texts_df = commit.append(
                "texts", distinct_df.observe(metrics, F.max("text_id").alias("last"))
            )
        append_sorted("rows", skew_join(unpivoted_df, texts_df, ["text"]))
        with using_settings(self.spark, _SMALL_PARTITIONS_CONF):
            postings_df = append_sorted(
                "postings", trigrams.build_posting_lists(texts_df)
            )
        append_sorted("dictionary", trigrams.build_ngram_dictionary(postings_df))
        anchor_postings_df = append_sorted(
            "anchors", anchors.build_anchor_postings(texts_df)
        )
        append_sorted(
            "common_anchors", anchors.count_frequent_anchors(anchor_postings_df)
        )
        return metrics.get["last"]

    def search_all(self, phrases_df: DataFrame) -> DataFrame:
        """Return every row and ``field_name`` that contains each distinct non-null ``phrase``.

        Matching is case-insensitive and literal (no wildcards). An empty phrase matches all fields.
        """
        snapshot = Snapshot(self)
        queries_df = (
            phrases_df.select("phrase")
            .dropna()
            .distinct()
            .withColumn("needle", F.lower("phrase"))
        )
        is_long = anchors.has_anchors("needle")
        with releasing_steps() as keep:
            trigram_candidates_df = _find_trigram_candidates(
                snapshot, queries_df.where(~is_long)
            )
            anchor_candidates_df = _find_anchor_candidates(
                snapshot, queries_df.where(is_long)
            )
            candidates_df = keep(
                materialize(trigram_candidates_df.unionByName(anchor_candidates_df))
            )

        is_candidate = build_key_pushdown_filter(candidates_df, "text_id")
        joined_df = skew_join(
            candidates_df, snapshot.read("texts").where(is_candidate), ["text_id"]
        )
        matched_df = joined_df.where(F.contains("text", "needle")).select(
            "needle", "text_id"
        )
        rows_df = snapshot.read("rows").where(is_candidate)
        hits_df = skew_join(
            rows_df, skew_join(matched_df, queries_df, ["needle"]), ["text_id"]
        )
        return hits_df.select("phrase", "field_name", "row_id", "journal_ids")

    def search(self, phrase: str, field: str | None = None) -> DataFrame:
        """Run ``search_all`` for one phrase, optionally limited to one of ``SEARCHED_FIELDS``."""
        if field not in (None, *SEARCHED_FIELDS):
            raise ValueError(
                f"only {' and '.join(SEARCHED_FIELDS)} are indexed, not {field!r}"
            )
        hits_df = self.search_all(literal_column(self.spark, "phrase", [phrase]))
        return hits_df.where(F.col("field_name") == field) if field else hits_df
