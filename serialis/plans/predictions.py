"""Jobs that predict or impute values missing from the sources."""

from pyspark.sql import DataFrame, SparkSession

from serialis.operators import predictions
from serialis.plans.inputs import read_listing, read_records
from serialis.sources.tables import read_table


def predict_journal_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict an area for each unranked journal, which area searches would otherwise miss."""
    return predictions.predict_areas(
        read_listing(spark, data_dir), read_records(spark, data_dir)
    )


def predict_unknown_apc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the fee probability for unknown APC values, which the catalogue treats as no fee."""
    return predictions.predict_fees(read_table(spark, data_dir, "journal_rows"))


def impute_missing_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute a quartile for each unranked entry; such entries pass every quartile filter."""
    return predictions.impute_quartiles(read_records(spark, data_dir))
