import random

import pytest

from serialis.operators.near_titles import MAX_EDIT_DISTANCE, find_nearest_titles
from serialis.plans.matching import match_unidentified_rows
from tests.support import to_multiset, make_df, select


def edit_distance(source, target):
    previous_row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        current_row = [i]
        for j, target_char in enumerate(target):
            current_row.append(
                min(
                    previous_row[j] + (source_char != target_char),
                    previous_row[j + 1] + 1,
                    current_row[-1] + 1,
                )
            )
        previous_row = current_row
    return previous_row[-1]


def find_nearest_journal(publisher, title, journals):
    distances = [
        (edit_distance(title, other_title), journal_ids)
        for journal_ids, other_publisher, other_title in journals
        if other_publisher == publisher
        and all((other_publisher, title, other_title))
        and abs(len(title) - len(other_title)) <= 2
    ]
    return min(
        (pair for pair in distances if pair[0] <= MAX_EDIT_DISTANCE),
        default=(None, None),
    )


def test_job_matches_brute_force(spark, awkward_dir, awkward_sql):
    normalized_columns = (
        "lower(trim(publisher, white_space)), lower(trim(title, white_space))"
    )
    journals = select(
        awkward_sql, f"SELECT journal_ids, {normalized_columns} FROM journals, rules"
    )
    rows = select(
        awkward_sql,
        f"SELECT row_id, {normalized_columns} FROM listing, rules WHERE NOT identified",
    )
    expected = [
        (row_id, *reversed(find_nearest_journal(*row, journals)))
        for row_id, *row in rows
    ]
    assert to_multiset(match_unidentified_rows(spark, awkward_dir)) == to_multiset(
        expected
    )


@pytest.mark.parametrize("crowded_above", [0, 2, 1_000])
def test_splitting_oversized_buckets_preserves_matches(spark, crowded_above):
    rng = random.Random(crowded_above)

    def generate_publisher_and_title():
        letters = rng.choices("abc\U00020000", k=rng.randint(1, 8))
        return rng.choice("PPPPQRST"), rng.choice(["", "of "]) + "".join(letters)

    journals = [(f"{i:04d}", *generate_publisher_and_title()) for i in range(400)]
    queries = {generate_publisher_and_title() for _ in range(400)}
    result_df = find_nearest_titles(
        make_df(spark, "publisher string, title string", queries),
        make_df(spark, "journal_ids string, publisher string, title string", journals),
        crowded_above,
    )
    expected = [(*row, *find_nearest_journal(*row, journals)) for row in queries]
    assert to_multiset(result_df) == to_multiset(
        row for row in expected if row[-1] is not None
    )
