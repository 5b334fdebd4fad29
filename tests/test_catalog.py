"""Tests for the catalog's business rules, using cases small enough to verify by hand."""

import pytest
from pyspark.sql import functions as F

from serialis import Catalog, catalog
from serialis.functions.conditions import (
    in_categories,
    matches_pattern,
    matches_license,
)
from serialis.functions.identifiers import is_journal_id
from serialis.operators.lookups import lookup_journals
from tests.support import (
    to_multiset,
    make_df,
    make_listing_df,
    make_table_df,
    make_category_record,
    values,
)

PRINT = "1000-0001"
ONLINE = "2000-000X"
OTHER = "3000-0003"
BOTH_ISSNS = f"{PRINT}, {ONLINE}"
JOURNAL = {"issn": PRINT, "eissn": ONLINE}


def make_catalog(spark, rows, records, by_overlap=False):
    return (
        Catalog(spark, by_overlap=by_overlap)
        .add_journal_sources(make_listing_df(spark, *rows))
        .add_category_sources(make_table_df(spark, "category_records", *records))
    )


def test_entity_uses_first_row_and_last_quartile(spark):
    rows = [
        JOURNAL
        | {"title": "Worse source", "languages": "Thai", "source_no": 2, "apc": "Yes"},
        JOURNAL | {"title": "Kept", "languages": "French,English"},
        JOURNAL | {"title": "Kept", "languages": "Czech, French", "source_no": 3},
    ]
    records = [
        make_category_record([PRINT], [("Only a piece", "Q1")]),
        make_category_record(
            [PRINT, ONLINE.lower()], [("Sleep", "Q1"), ("Pain", "Q1"), ("Pain", "Q2")]
        ),
        make_category_record([PRINT, ONLINE], [("Sleep", None)], ["Brain"]),
        make_category_record([PRINT, ONLINE], [("Worse source", "Q1")], source_no=2),
        make_category_record([PRINT, ONLINE], [("No area", "Q1")], [], source_no=0),
    ]
    (entity,) = make_catalog(spark, rows, records).journals_with_apc().collect()
    assert (entity.journal_ids, entity.title, entity.apc) == (BOTH_ISSNS, "Kept", False)
    assert entity.languages == ["French", "English", "Czech"]
    assert entity.categories == [("Pain", "Q2"), ("Sleep", None)]
    assert entity.areas == ["Brain", "Health"]


def test_first_added_source_takes_precedence_until_sources_are_cleared(spark):
    first_df = make_listing_df(spark, JOURNAL | {"title": "First", "source_no": 9})
    second_df = make_listing_df(
        spark, JOURNAL | {"title": "Second"}, {"issn": OTHER, "title": "Only here"}
    )
    original_catalog = Catalog(spark).add_journal_sources(first_df, second_df)
    swapped_catalog = original_catalog.clear_journal_sources().add_journal_sources(
        second_df, first_df
    )

    assert values(original_catalog.journals(), "title") == ["First", "Only here"]
    assert values(swapped_catalog.journals(), "title") == ["Only here", "Second"]
    assert original_catalog.clear_journal_sources().journals().collect() == []
    assert original_catalog.categories().collect() == []


def test_subject_filters_match_any_source_but_return_first_source_attributes(spark):
    first_df = make_table_df(
        spark,
        "category_records",
        make_category_record([], [("Sleep", "Q3"), ("Sleep", "Q2")], ["Mind"]),
    )
    second_df = make_table_df(
        spark,
        "category_records",
        make_category_record([], [("SLEEP", "Q1")], ["Brain"]),
        make_category_record(
            [], [("Pain", quartile) for quartile in ("Q2", "Q3", "Q4", "-")], ["MIND"]
        ),
    )
    subject_catalog = Catalog(spark).add_category_sources(first_df, second_df)
    sleep = ("sleep", "Sleep", "Q2, Q3")
    pain = ("pain", "Pain", None)

    assert to_multiset(subject_catalog.categories_with_quartile("Q1")) == to_multiset(
        [sleep]
    )
    assert to_multiset(
        subject_catalog.categories_assigned_to_areas("brain")
    ) == to_multiset([sleep])
    assert to_multiset(subject_catalog.categories_assigned_to_areas()) == to_multiset(
        [sleep, pain]
    )
    assert values(subject_catalog.areas_assigned_to_categories("pain"), "area") == [
        "Mind"
    ]
    assert values(subject_catalog.areas(), "area") == ["Brain", "Mind"]


def test_file_scan_count_is_independent_of_split_source_count(spark, tmp_path, capsys):
    scan_counts = set()
    for count in (3, 40):
        rows = [
            JOURNAL | {"source_no": source_no, "title": str(source_no)}
            for source_no in range(count)
        ]
        make_listing_df(spark, *rows).write.parquet(f"{tmp_path}/{count}")
        sources = catalog.split_sources(spark.read.parquet(f"{tmp_path}/{count}"))
        journals_df = (
            Catalog(spark).add_journal_sources(*reversed(sources[:-1])).journals()
        )
        journals_df.explain()
        scan_counts.add(capsys.readouterr().out.count("FileScan"))
        assert len(sources) == count and values(journals_df, "title") == [
            str(count - 2)
        ]
    assert len(scan_counts) == 1


def test_area_and_license_filters_match_any_source(spark):
    rows = [
        JOURNAL | {"license": "CC0"},
        JOURNAL | {"license": "CC BY, CC BY-NC-ND", "source_no": 2},
        {"issn": OTHER, "license": "CC BY-NC"},
        {"issn": ONLINE, "license": "CC BY"},
    ]
    records = [
        make_category_record([ONLINE], [("Sleep", None)], ["MIND"]),
        make_category_record([OTHER], [("Mind", "Q1")]),
    ]
    result_df = make_catalog(spark, rows, records).journals_in_areas_with_license(
        "Mind", "cc by-nc"
    )
    assert to_multiset(
        result_df.select("journal_ids", "license", "areas")
    ) == to_multiset([(BOTH_ISSNS, "CC0", ["MIND"])])


def test_name_lookup_prefers_first_source_then_category_over_area(spark):
    records = [
        make_category_record([], [("Sleep", "Q2"), ("Sleep", "Q1")], ["Sleep", "Mind"]),
        make_category_record([], [("Mind", "Q1"), ("Pain", None)], source_no=2),
    ]
    result_df = make_catalog(spark, [], records).entities(
        ["SLEEP", "mind", "Pain", " Pain"]
    )
    assert to_multiset(
        result_df.select("lookup_id", "kind", "name", "quartile")
    ) == to_multiset(
        [
            ("SLEEP", "category", "Sleep", "Q1, Q2"),
            ("mind", "area", "Mind", None),
            ("Pain", "category", "Pain", None),
            (" Pain", "none", None, None),
        ]
    )


@pytest.mark.parametrize("by_overlap, areas", [(False, []), (True, ["Health"])])
def test_reversed_issns_match_only_by_overlap(spark, by_overlap, areas):
    records = [make_category_record([ONLINE, PRINT], [("Sleep", "Q1")])]
    entity = make_catalog(spark, [JOURNAL], records, by_overlap).entity(PRINT)
    assert (entity.kind, entity.journal_ids, entity.areas) == (
        "journal",
        BOTH_ISSNS,
        areas,
    )


def test_unknown_id_returns_none(spark):
    assert make_catalog(spark, [JOURNAL], []).entity("Nothing") is None


def test_all_quartiles_filter_matches_nonstandard_values_except_for_diamond_journals(
    spark,
):
    journal_catalog = make_catalog(
        spark, [JOURNAL], [make_category_record([PRINT], [("Sleep", "-")])]
    )
    quartiles = ["Q1", "Q2", "Q3", "Q4"]
    assert (
        journal_catalog.journals_in_categories_with_quartile(
            quartiles=quartiles
        ).count()
        == 1
    )
    assert journal_catalog.diamond_journals(quartiles=quartiles).count() == 0


def test_lookups_rank_by_source_then_candidate_then_exact_match(spark):
    listing_df = make_listing_df(
        spark,
        JOURNAL,
        {"issn": PRINT},
        {"issn": ONLINE, "source_no": 2},
        {"issn": f"ISSN {OTHER}"},
    )
    expected = {
        PRINT: PRINT,
        PRINT[:-1]: BOTH_ISSNS,
        ONLINE: BOTH_ISSNS,
        f"{OTHER}, {PRINT}": f"ISSN {OTHER}",
    }
    requests_df = make_df(
        spark,
        "lookup_id string",
        [(lookup_id,) for lookup_id in [*expected, "9999-9999"]],
    )
    result_df = lookup_journals(requests_df, listing_df).select(
        "lookup_id", "journal_ids"
    )
    assert to_multiset(result_df) == to_multiset(expected.items())


@pytest.mark.parametrize(
    "categories, quartiles, passing",
    [
        (None, None, ["Q1", "Q2", "unranked"]),
        ([None], set(), ["Q1", "Q2", "unranked"]),
        ("SLEEP", "Q1", ["Q1", "unranked"]),
        (["Sleep", "Unknown"], ["Q1", "Q5"], ["Q1", "Q2", "unranked"]),
        (["Unknown"], None, []),
        (["Sl__p"], None, []),
    ],
)
def test_category_and_quartile_filters(spark, categories, quartiles, passing):
    rows = [
        (quartile or "unranked", [("Sleep", quartile)])
        for quartile in ("Q1", "Q2", None)
    ]
    schema = "name string, categories array<struct<id string, quartile string>>"
    journals_df = make_df(spark, schema, [*rows, ("without categories", [])])
    assert (
        values(journals_df.where(in_categories(categories, quartiles)), "name")
        == passing
    )


def test_license_and_pattern_filters(spark):
    licenses = ["CC BY-NC", "CC0", "a\\b"]
    df = make_df(spark, "license string", [(text,) for text in licenses])
    assert values(df.where(matches_license(["\tcc by "])), "license") == ["CC BY-NC"]
    assert values(df.where(matches_license([])), "license") == licenses
    assert (
        values(df.where(matches_pattern("license", ["cc_", "A\\%"])), "license")
        == licenses[1:]
    )


def test_is_journal_id_accepts_very_long_id_lists(spark):
    long_id_list = F.concat(F.repeat(F.lit(f"{PRINT}, "), 50_000), F.lit(ONLINE))
    assert spark.range(1).select(is_journal_id(long_id_list)).first()[0]
