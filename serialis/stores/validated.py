"""Stores that split input into valid and quarantined rows."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from serialis.operators.quality import check_category_records, check_journal_rows
from serialis.sources.tables import SCHEMAS
from serialis.stores.store import Snapshot, Store

_VALIDATION_RESULT_SCHEMA = "valid boolean, violations array<string>"


class ValidatedStore(Store, ABC):
    """A store that routes each row to either its ``valid`` or its ``quarantine`` table."""

    @abstractmethod
    def check(self, df: DataFrame) -> DataFrame:
        """Add the ``valid`` and ``violations`` columns."""

    def validate(self, df: DataFrame) -> None:
        """Validate the rows and overwrite both tables with the results."""
        checked_df = self.check(df)
        with self.commit() as commit:
            commit.replace("valid", checked_df.where(F.col("valid")))
            commit.replace("quarantine", checked_df.where(~F.col("valid")))

    def verdicts(self) -> DataFrame:
        """Return all valid and quarantined rows with their validation results."""
        snapshot = Snapshot(self)
        return snapshot.read("valid").unionByName(snapshot.read("quarantine"))


class ValidatedJournalRows(ValidatedStore):
    """Raw journal rows, split by whether they can be loaded as journals."""

    TABLES = dict.fromkeys(
        ("valid", "quarantine"),
        f"{SCHEMAS['journal_rows']}, journal_ids string, {_VALIDATION_RESULT_SCHEMA}",
    )

    def check(self, df: DataFrame) -> DataFrame:
        return check_journal_rows(df)


class ValidatedCategoryRecords(ValidatedStore):
    """Category records, split by whether they can be loaded without data loss."""

    TABLES = dict.fromkeys(
        ("valid", "quarantine"),
        f"{SCHEMAS['category_records']}, {_VALIDATION_RESULT_SCHEMA}",
    )

    def check(self, df: DataFrame) -> DataFrame:
        return check_category_records(df)
