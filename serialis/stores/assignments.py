"""A flat category table that is fully overwritten on each load."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from serialis.operators.ordering import composite_sort_key
from serialis.operators.records import from_assignments, to_assignments
from serialis.stores.store import Store


class AssignmentStore(Store):
    """Stores the most recent load, with one row per record, category entry and area."""

    TABLES = {
        "assignments": (
            "source_no int, record_id bigint, internal_id string, cat_pos int, area_pos int, "
            "journal_ids string, category string, quartile string, area string"
        )
    }

    def replace(self, records_df: DataFrame) -> None:
        """Overwrite the stored records. Existing data is preserved if the load fails."""
        with self.commit() as commit:
            commit.replace(
                "assignments", to_assignments(records_df, "source_no", "record_id")
            )

    def assignments(self) -> DataFrame:
        """Return the stored rows with a ``row_no`` that increases in stored order."""
        sort_key = composite_sort_key(F.col("record_id"), F.col("cat_pos"))
        return self.read("assignments").withColumn("row_no", sort_key).drop("record_id")

    def records(self) -> DataFrame:
        """Return the stored rows as a category source for a catalog."""
        return from_assignments(self.assignments())
