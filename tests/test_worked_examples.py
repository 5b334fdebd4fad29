"""Test jobs on a three-journal catalog against hand-computed schemas and rows."""

import pyarrow.parquet as pq
import pytest

from serialis.operators.graph import JOURNAL_CLASS, PREDICATES, TYPE_PREDICATE
from serialis.plans.registry import JOBS
from serialis.sources.tables import table_path
from tests.support import make_arrow_table, to_multiset, make_category_record

PRINT = "1000-0001"
NOTES = "2000-000X"
TUMOURS = "3000-0003"
ECOLOGY_IDS = f"{PRINT}, {NOTES}"
CARE, OPEN = "Clinical Care", "CC BY, CC BY-NC"
ECOLOGY_ROW = (
    ECOLOGY_IDS,
    "Journal of Ecology",
    "French, English",
    "Quorvane",
    True,
    OPEN,
    False,
)
TUMOURS_ROW = (TUMOURS, "Tumours", "english", "North University", False, "CC0", True)
RELICENSED_ROW = (*TUMOURS_ROW[:5], "Own", True)


def make_raw_row(row, **overrides):
    columns = ("issn", "title", "languages", "publisher", "seal", "license", "apc")
    return (
        dict(zip(columns, [{True: "Yes", False: "No"}.get(cell, cell) for cell in row]))
        | overrides
    )


def triples(journal_no, row):
    values = [str(cell).lower() if isinstance(cell, bool) else cell for cell in row]
    return [
        {
            "subject": f"journal-{journal_no}",
            "predicate": predicate,
            "object_value": value,
        }
        for predicate, value in [
            (TYPE_PREDICATE, JOURNAL_CLASS),
            *zip(PREDICATES.values(), values),
        ]
    ]


STORED_ASSIGNMENTS = [
    ("cat-1", ECOLOGY_IDS, "Oncology", "Q2", CARE),
    ("cat-2", TUMOURS, "Oncology", "Q2", "Computing"),
    ("cat-2", TUMOURS, "Law", None, "Society"),
]
TABLES = {
    "journal_rows": [
        make_raw_row(ECOLOGY_ROW, source_no=2, apc="Yes", languages="Czech"),
        make_raw_row(ECOLOGY_ROW),
        make_raw_row(TUMOURS_ROW),
        {"issn": NOTES, "title": "Notes", "publisher": "Quorvane"},
        {"issn": "30000003"},
        {"issn": "4000 000x"},
        {"issn": "n/a"},
    ],
    "category_records": [
        make_category_record(
            [PRINT, NOTES],
            [("Oncology", "Q3"), ("Oncology", "Q1"), ("Soil", None)],
            [CARE],
        ),
        make_category_record([TUMOURS], [("Oncology", "Q2")], [CARE, "Computing"]),
        make_category_record(["-"], [("Law", "Q5")], []),
    ],
    "category_store": [
        dict(zip(("internal_id", "journal_ids", "category", "quartile", "area"), row))
        for row in STORED_ASSIGNMENTS
    ],
    "journal_triples": [
        *triples(1, ECOLOGY_ROW),
        *triples(2, TUMOURS_ROW),
        *triples(2, RELICENSED_ROW),
        *triples(3, ECOLOGY_ROW[:-1]),
    ],
    "lookup_requests": [
        {"lookup_id": lookup_id}
        for lookup_id in (ECOLOGY_IDS, f"{PRINT}, {TUMOURS}", "Law")
    ],
    "saved_searches": [
        {"search_kind": "title", "phrase": "ECOLOG"},
        {"search_kind": "license", "licenses": [" cc0"]},
        {"search_kind": "quartile_categories", "quartiles": ["Q3"]},
        {"search_kind": "category_areas", "categories": ["soil"]},
        {
            "search_kind": "in_categories",
            "categories": ["Oncology"],
            "quartiles": ["Q2", "Q3"],
        },
        {"search_kind": "in_areas", "areas": [CARE], "licenses": ["cc by"]},
        {"search_kind": "diamond"},
    ],
}

# Columns are written as name:type; the type defaults to string when omitted.
LISTING_COLUMNS = (
    "journal_ids title languages publisher seal:boolean license apc:boolean"
)
SEARCH_HIT_COLUMNS = "search_id:bigint journal_ids"
EXPECTED = {
    "batch_text_searches": (SEARCH_HIT_COLUMNS, (1, ECOLOGY_IDS), (2, TUMOURS)),
    "batch_subject_searches": (
        "search_id:bigint name_key",
        (3, "oncology"),
        (4, "clinical care"),
    ),
    "batch_category_mashups": (SEARCH_HIT_COLUMNS, (5, TUMOURS)),
    "batch_area_license_mashups": (SEARCH_HIT_COLUMNS, (6, ECOLOGY_IDS)),
    "batch_diamond_mashups": (SEARCH_HIT_COLUMNS, (7, ECOLOGY_IDS)),
    "store_distinct_names": (
        "kind name",
        *[("category", name) for name in ("Oncology", "Law")],
        *[("area", name) for name in (CARE, "Computing", "Society")],
    ),
    "store_pairs_by_area_pattern": (
        "area category",
        (CARE, "Oncology"),
        ("Computing", "Oncology"),
    ),
    "store_pairs_by_category_pattern": (
        "area category",
        (CARE, "Oncology"),
        ("Computing", "Oncology"),
    ),
    "store_rows_by_name": (
        "matched_on internal_id journal_ids category quartile area",
        ("category", *STORED_ASSIGNMENTS[0]),
        ("category", *STORED_ASSIGNMENTS[1]),
        ("area", *STORED_ASSIGNMENTS[1]),
    ),
    "store_subjects_by_journal_id": (
        "lookup_id journal_ids categories:array<struct<id:string,quartile:string>> "
        "areas:array<string>",
        (ECOLOGY_IDS, ECOLOGY_IDS, [("Oncology", "Q2")], [CARE]),
        (
            f"{PRINT}, {TUMOURS}",
            TUMOURS,
            [("Law", None), ("Oncology", "Q2")],
            ["Computing", "Society"],
        ),
    ),
    "category_edition_changes": (
        "ids_key category change old_quartile new_quartile",
        (ECOLOGY_IDS.lower(), "Oncology", "reranked", "Q2", "Q1"),
        (ECOLOGY_IDS.lower(), "Soil", "added", None, None),
        (TUMOURS, "Law", "dropped", None, None),
    ),
    "flatten_journals": (
        LISTING_COLUMNS.replace("title", "ids_text title"),
        (ECOLOGY_IDS, *ECOLOGY_ROW),
        (TUMOURS, *TUMOURS_ROW),
        (NOTES, NOTES, "Notes", "", "Quorvane", False, "", False),
    ),
    "flatten_journal_subjects": (
        "journal_ids kind name quartile",
        (ECOLOGY_IDS, "category", "Oncology", "Q1"),
        (ECOLOGY_IDS, "category", "Soil", None),
        (ECOLOGY_IDS, "area", CARE, None),
        (TUMOURS, "category", "Oncology", "Q2"),
        (TUMOURS, "area", CARE, None),
        (TUMOURS, "area", "Computing", None),
    ),
    "graph_journals_with_title": (LISTING_COLUMNS, ECOLOGY_ROW),
    "graph_journals_published_by": (LISTING_COLUMNS, TUMOURS_ROW, RELICENSED_ROW),
    "graph_journals_with_license": (LISTING_COLUMNS, ECOLOGY_ROW, TUMOURS_ROW),
    "graph_journals_with_apc": (LISTING_COLUMNS, TUMOURS_ROW, RELICENSED_ROW),
    "graph_journals_with_seal": (LISTING_COLUMNS, ECOLOGY_ROW),
    "graph_journals_by_id": (
        "lookup_id " + LISTING_COLUMNS.replace("languages", "languages:array<string>"),
        (ECOLOGY_IDS, *ECOLOGY_ROW[:2], ["English", "French"], *ECOLOGY_ROW[3:]),
    ),
    "graph_integrity_audit": (
        "subject predicate value_count:bigint problem",
        ("journal-2", "schema:license", 2, "multiple"),
        ("journal-3", "schema:hasAPC", 0, "missing"),
    ),
    "graph_reconciliation": (
        "journal_ids stored_versions:bigint delivered_versions:bigint common_versions:bigint "
        "status",
        (ECOLOGY_IDS, 1, 2, 1, "different"),
        (TUMOURS, 2, 1, 1, "different"),
        *[
            (ids, 0, 1, 0, "rows_only")
            for ids in (NOTES, "30000003", "4000 000x", "n/a")
        ],
    ),
    "area_access_summary": (
        "area_key journals:bigint diamond_journals:bigint sealed_journals:bigint "
        "publishers:bigint diamond_share:double",
        ("clinical care", 2, 1, 1, 2, 0.5),
        ("computing", 1, 0, 0, 1, 0.0),
    ),
    "category_quartile_matrix": (
        "category q1:bigint q2:bigint q3:bigint q4:bigint unranked:bigint other_rank:bigint "
        "journals:bigint",
        ("Oncology", 1, 1, 0, 0, 0, 0, 2),
        ("Soil", 0, 0, 0, 0, 1, 0, 1),
    ),
    "publisher_portfolios": (
        "publisher journals:bigint apc_journals:bigint sealed_journals:bigint "
        "ranked_journals:bigint q1_journals:bigint area_count:bigint main_area",
        ("Quorvane", 2, 0, 1, 1, 1, 1, "clinical care"),
        ("North University", 1, 1, 0, 1, 0, 2, "clinical care"),
    ),
    "top_diamond_publishers_per_area": (
        "area_key position:int publisher journals:bigint",
        ("clinical care", 1, "Quorvane", 1),
    ),
    "license_mix_by_area": (
        "area_key license_key journals:bigint share:double",
        *[("clinical care", name, 1, 0.5) for name in ("cc by", "cc by-nc", "cc0")],
        ("computing", "cc0", 1, 1.0),
    ),
    "category_cooccurrence": (
        "category_a category_b shared_journals:bigint jaccard:double",
        ("oncology", "soil", 1, 0.5),
    ),
    "language_counts": (
        "language_key journals:bigint diamond_journals:bigint sole_language_journals:bigint",
        ("english", 2, 1, 1),
        ("french", 1, 1, 0),
    ),
    "journal_facet_counts": (
        "license apc:boolean seal:boolean journals:bigint",
        *[
            (name, apc_facet, seal_facet, 1)
            for name, apc, seal in [
                (OPEN, False, True),
                ("CC0", True, False),
                ("", False, False),
            ]
            for apc_facet in (apc, None)
            for seal_facet in (seal, None)
        ],
        *[
            (None, *flags, 1)
            for flags in [(False, True), (True, False), (False, False)]
        ],
        *[(None, True, None, 1), (None, False, None, 2)],
        *[(None, None, True, 1), (None, None, False, 2)],
        (None, None, None, 3),
    ),
    "journal_source_conflicts": (
        "journal_ids field_name value_count:bigint source_count:bigint kept_value",
        (ECOLOGY_IDS, "apc", 2, 2, "false"),
    ),
    "shared_issns": (
        "issn journal_count:bigint title_count:bigint first_journal_ids",
        (NOTES, 2, 2, ECOLOGY_IDS),
    ),
    "quartile_conflicts": (
        "source_no:int ids_key category quartile_count:bigint winning_quartile",
        (1, ECOLOGY_IDS.lower(), "Oncology", 2, "Q1"),
    ),
    "validate_category_records": (
        "record_id:bigint valid:boolean violations:array<string>",
        (1, True, []),
        (2, True, []),
        (3, False, ["no_areas", "odd_identifier", "odd_quartile"]),
    ),
    "repair_journal_ids": (
        "row_id:bigint journal_ids repaired_ids outcome",
        (5, "30000003", TUMOURS, "known_journal"),
        (6, "4000 000x", "4000-000X", "new_journal"),
        (7, "n/a", None, "beyond_repair"),
    ),
}


@pytest.fixture(scope="module")
def example_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("example")
    for table, rows in TABLES.items():
        pq.write_table(make_arrow_table(table, rows), table_path(folder, table))
    return str(folder)


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_schema_and_rows(spark, example_dir, name):
    expected_schema, *expected_rows = EXPECTED[name]
    result_df = JOBS[name](spark, example_dir)
    assert [
        ":".join(column).removesuffix(":string") for column in result_df.dtypes
    ] == expected_schema.split()
    assert to_multiset(result_df) == to_multiset(expected_rows)
