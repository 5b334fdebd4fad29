"""Streaming ingestion of category files."""

from pyspark.sql import DataFrame

from serialis.stores.store import Commit
from serialis.stores.uploads import CategoryStore
from serialis.streaming.following import StreamingStore


class StreamingCategoryStore(StreamingStore, CategoryStore):
    """A ``CategoryStore`` updated as files arrive; late files of old editions add no rows."""

    def apply(self, batch_df: DataFrame, commit: Commit) -> None:
        self.load(batch_df, commit)
