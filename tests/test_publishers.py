import pytest
from pyspark.sql import functions as F

from serialis import clean_rows
from serialis.operators.publishers import group_spellings
from serialis.plans.matching import group_publisher_spellings
from tests.support import make_listing_df, make_numbered_rows
from tests.watching import iter_plan_nodes, watching

CANONICAL_PUBLISHER = "Tarnwick Open Press"

# Synthetic test cases: (spelling, row count, ISSN, expected canonical publisher).
CASES = [
    (CANONICAL_PUBLISHER, 60, "1000-0001", CANONICAL_PUBLISHER),
    ("The Tarnwick Open Press.", 1, None, CANONICAL_PUBLISHER),
    ("TARNWICK  OPENPRESS ", 9, None, CANONICAL_PUBLISHER),
    ("Tarnwik Open Press", 3, None, CANONICAL_PUBLISHER),
    ("Tarnwick Oppen Press", 1, None, CANONICAL_PUBLISHER),
    ("Tranwick Open Press", 2, None, CANONICAL_PUBLISHER),
    ("Tarnwick Open Prezs", 1, "1000-0001", CANONICAL_PUBLISHER),
    ("Barnwick Open Press", 1, "2000-0002", "Barnwick Open Press"),
    ("Tarwick Open Press", 20, None, "Tarwick Open Press"),
    ("Another House", 1, "1000-0001", "Another House"),
    ("Издательство Север", 5, None, "Издательство Север"),
    ("Издатльство Север", 1, None, "Издательство Север"),
    ("Elmsgrove Press", 1, None, "Elmsgrove Press"),
    ("Elmsgrove Prses", 1, None, "Elmsgrove Press"),
    ("Oakenholt Press", 1, None, "Oakenholt Press"),
    ("Oaknholt Press", 1, None, "Oakenholt Press"),
    ("Oakkenholt Press", 1, None, "Oakenholt Press"),
    ("QRST", 50, None, "QRST"),
    ("QRS", 1, None, "QRS"),
    ("???", 1, None, "???"),
    ("Xarnwick Open Press", 1, "1000-0001", CANONICAL_PUBLISHER),
    ("Smith & Sons", 2, None, "Smith & Sons"),
    ("Smith and Sons, Ltd.", 1, None, "Smith & Sons"),
    ("Smith & Sons GmbH & Co. KG", 1, None, "Smith & Sons"),
    ("Smith & Daughters", 1, None, "Smith & Daughters"),
    ("Universit\u00e9 Nord", 2, None, "Universit\u00e9 Nord"),
    ("Universite\u0301 Nord S.A.", 1, None, "Universit\u00e9 Nord"),
]


@pytest.mark.parametrize(
    "copies, others",
    [(1, []), (100, [("Carnwick Open Press", 90, None, "Carnwick Open Press")])],
)
def test_groups_spelling_variants_but_not_similar_publishers_at_any_scale(
    spark, copies, others
):
    cases = CASES + others
    rows = [
        {"publisher": name, "issn": issn}
        for name, count, issn, _ in cases
        for _ in range(count)
    ] * copies
    rows += [{"publisher": missing_value} for missing_value in (None, "", " ", "N/A")]
    groups = {
        row.publisher: row
        for row in group_spellings(make_listing_df(spark, *rows)).collect()
    }

    canonical_names = {name: row.canonical_publisher for name, row in groups.items()}
    assert canonical_names == {name: canonical for name, _, _, canonical in cases}
    assert groups[CANONICAL_PUBLISHER][2:] == (60 * copies, 78 * copies, 8)


def test_groups_all_misspellings_of_largest_publisher(spark, sample_dir, sample_sql):
    similar_names = sample_sql.sql("""SELECT DISTINCT publisher FROM journal_rows
        WHERE damerau_levenshtein(lower(publisher), 'quorvane open press') <= 4""")
    groups = group_publisher_spellings(spark, sample_dir).collect()
    variants = {
        row.publisher
        for row in groups
        if row.canonical_publisher == "Quorvane Open Press"
    }
    assert len(variants) > 5
    assert variants == {name for (name,) in similar_names.fetchall()}
    assert len(groups) == len({row.publisher for row in groups})


def test_exploded_typo_variants_are_not_broadcast(spark):
    listing_df = clean_rows(make_numbered_rows(spark, 2000)).withColumn(
        "publisher", F.md5("title")
    )
    with watching(spark) as metrics:
        assert group_spellings(listing_df).count() == 2000
    broadcasts = metrics.steps("BroadcastExchange")
    subtree_nodes = [
        node for broadcast in broadcasts for node in iter_plan_nodes(broadcast)
    ]
    assert max(map(metrics.rows_out, subtree_nodes), default=0) <= 2 * 2000
