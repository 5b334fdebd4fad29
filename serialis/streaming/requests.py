"""Streaming jobs that consume lookup requests, where retries appear as exact duplicate rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from serialis.functions.identifiers import is_journal_id
from serialis.operators.lookups import build_id_index, resolve_requests
from serialis.operators.names import build_name_index
from serialis.sources.workspace import materialize
from serialis.stores.store import Commit
from serialis.streaming.following import StreamingStore, deduplicate_stream


class LookupResponses(StreamingStore):
    """One response per request, with retries deduplicated by streaming state, not a table scan.

    The catalogue is indexed once, when the job is initialised.
    """

    TABLES = {
        "answers": "request_id bigint, lookup_id string, kind string, resolved_id string"
    }

    def __init__(
        self, spark: SparkSession, location: str, listing: DataFrame, records: DataFrame
    ):
        super().__init__(spark, location)
        self._ids = materialize(build_id_index(listing))
        self._names = materialize(build_name_index(records))

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return deduplicate_stream(stream_df.select("request_id", "lookup_id"))

    def apply(self, batch_df: DataFrame, commit: Commit) -> None:
        # Materialize the batch: it is read several times, and each read would reload the state.
        commit.append(
            "answers", resolve_requests(materialize(batch_df), self._ids, self._names)
        )

    def answers(self) -> DataFrame:
        """Return the stored responses."""
        return self.read("answers")


class DailyLookupCounts(StreamingStore):
    """Counts of distinct requests and distinct IDs per day and ID kind.

    There is no watermark: late rows always count towards their event date. Streaming state tracks
    what has been counted, so a batch adds only its new requests and IDs to the stored counts.
    """

    TABLES = {
        "counts": "asked_on date, id_kind string, requests bigint, distinct_ids bigint"
    }

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        id_kind = (
            F.when(F.isnull("lookup_id"), "missing")
            .when(is_journal_id("lookup_id"), "journal")
            .otherwise("name")
        )
        # Split each request into two rows to deduplicate request IDs and lookup IDs independently.
        stacked_ids = F.stack(
            F.lit(2), "request_id", F.lit(None), F.lit(None), "lookup_id"
        )
        return deduplicate_stream(
            stream_df.select(
                F.col("asked_at").cast("date").alias("asked_on"),
                id_kind.alias("id_kind"),
                stacked_ids.alias("request_id", "lookup_id"),
            )
        )

    def apply(self, batch_df: DataFrame, commit: Commit) -> None:
        keys = ("asked_on", "id_kind")
        deltas_df = batch_df.groupBy(*keys).agg(
            F.count("request_id"), F.count("lookup_id")
        )
        totals = [F.sum(name).alias(name) for name in ("requests", "distinct_ids")]
        commit.replace(
            "counts", commit.read("counts").union(deltas_df).groupBy(*keys).agg(*totals)
        )

    def counts(self) -> DataFrame:
        """Return the counts for each day and ID kind."""
        return self.read("counts")
