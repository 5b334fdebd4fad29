import random

import pytest
from pyspark.sql import functions as F

from serialis.operators.alternatives import find_fee_free_alternatives
from tests.support import to_multiset, make_df
from tests.watching import watching

JOURNAL_SCHEMA = (
    "journal_ids string, title string, apc boolean, "
    "categories array<struct<id string, quartile string>>"
)


@pytest.mark.parametrize("pairs_per_set", [2, 1000], ids=["split", "paired"])
def test_alternatives_match_brute_force(spark, pairs_per_set):
    rng, journals = random.Random(2), []
    for i in range(300):
        names = rng.choices(
            "AaBCDEFGH", [9, 3, 9, 5, 3, 2, 1, 1, 1], k=rng.randrange(7)
        )
        names += [f"broad{j}" for j in range(30) if i % 4 == 0 and rng.random() < 0.95]
        entries = [
            {"id": name, "quartile": rng.choice(["Q1", "q1", None])} for name in names
        ]
        journals.append((f"{i:03d}", f"Title {i}", rng.random() < 0.5, entries))

    def get_subjects(entries):
        return {entry["id"].lower() for entry in entries}

    expected = []
    for journal_ids, _, has_apc, journal_entries in journals:
        candidates = []
        for other_ids, title, other_has_apc, entries in journals:
            if (
                has_apc
                and not other_has_apc
                and (
                    overlap := len(
                        get_subjects(journal_entries) & get_subjects(entries)
                    )
                )
            ):
                q1_count = len(
                    get_subjects(
                        entry for entry in entries if entry["quartile"] == "Q1"
                    )
                )
                candidates.append(
                    (
                        other_ids,
                        title,
                        overlap,
                        overlap / len(get_subjects(journal_entries + entries)),
                        q1_count,
                    )
                )
        candidates.sort(
            key=lambda candidate: (-candidate[3], -candidate[4], candidate[0])
        )
        expected += [
            (journal_ids, rank, *candidate)
            for rank, candidate in enumerate(candidates[:3], 1)
        ]
    result_df = find_fee_free_alternatives(
        make_df(spark, JOURNAL_SCHEMA, journals), pairs_per_set=pairs_per_set
    )
    assert to_multiset(result_df) == to_multiset(expected)


def test_subject_shared_by_all_journals_does_not_explode_join(spark):
    names = F.array(F.lit("Common"), F.col("id").cast("string"))
    entries = F.transform(
        names, lambda name: F.struct(name.alias("id"), F.lit("").alias("quartile"))
    )
    journals_df = spark.range(20_000).select(
        F.format_string("%05d", "id").alias("journal_ids"),
        F.lit("").alias("title"),
        (F.col("id") >= 10_000).alias("apc"),
        entries.alias("categories"),
    )
    with watching(spark) as metrics:
        counts_df = (
            find_fee_free_alternatives(journals_df).groupBy("alternative_ids").count()
        )
        assert to_multiset(counts_df) == to_multiset(
            (f"0000{i}", 10_000) for i in range(3)
        )
    assert max(map(metrics.rows_out, metrics.steps("Join"))) <= 40_000


def test_pairs_outside_top_k_are_pruned_before_shuffle(spark):
    def make_entries(index):
        return [{"id": name, "quartile": None} for name in ("Common", str(index))]

    rows = [(f"{i:03d}", "", i >= 200, make_entries(i)) for i in range(400)]
    journals_df = make_df(spark, JOURNAL_SCHEMA, rows)
    with watching(spark) as metrics:
        grouped = find_fee_free_alternatives(journals_df, pairs_per_set=1000).groupBy(
            "alternative_ids"
        )
        assert to_multiset(grouped.count()) == to_multiset(
            (f"00{i}", 200) for i in range(3)
        )
    assert max(map(sum, metrics.task_loads.values())) < 200 * 200 / 4
