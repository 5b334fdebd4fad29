"""Profile a delivered file before loading it."""

from pyspark.sql import DataFrame, SparkSession

from serialis.operators.profiles import describe_untyped
from serialis.sources.journal_csv import unpivot_large_file
from serialis.sources.workspace import materialize, releasing_steps


def profile_csv_file(spark: SparkSession, path: str) -> DataFrame:
    """Infer the type and compute exact statistics for each column of a CSV file, without sampling.

    The file may be compressed and of any size. Raises ``CorruptFileError`` if it is corrupt.
    """
    with releasing_steps() as retain:
        profile_df = describe_untyped(*unpivot_large_file(spark, path), fine_types=True)
        return retain(materialize(profile_df.drop("file_count")))
