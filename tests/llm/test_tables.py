import pytest
from pyspark.sql import functions as F

from serialis.llm.tables import bounded_sample, lookup_join
from tests.support import to_multiset


@pytest.mark.parametrize("most_bytes", [10, 10_000])
def test_lookup_join_broadcasts_only_within_size_limit(
    spark, configure, capsys, most_bytes
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    lookup_df = spark.range(0, 20, 2).withColumn("half", F.expr("id DIV 2"))
    joined_df = lookup_join(spark.range(3), lookup_df, "id", "left", most_bytes)
    joined_df.explain()
    assert ("Broadcast" in capsys.readouterr().out) == (most_bytes > 10)
    assert to_multiset(joined_df) == to_multiset([(0, 0), (1, None), (2, 1)])


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    samples = [
        to_multiset(bounded_sample(spark.range(0, 9000, 1, num_partitions), "id", 50))
        for num_partitions in (1, 7)
    ]
    assert samples[0] == samples[1] and samples[0].total() == 50
