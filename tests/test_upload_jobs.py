"""Test the file ingestion jobs against pure-Python reference parsers."""

import re
from collections import Counter

import numpy as np
import pytest

from serialis.operators.journals import FIELDS, VERSION_FIELDS
from serialis.operators.profiles import MISSING_MARKERS
from serialis.plans import profiles, streams, uploads
from serialis.sources.folders import UnsupportedLocationError
from serialis.sources.journal_csv import HEADERS
from serialis.sources.tables import table_path
from tests.brute_force import (
    csv_lines,
    csv_records,
    json_records,
    expected_stored_assignments,
    expected_stored_journals,
)
from tests.support import to_multiset, make_table_df, read_dicts


@pytest.fixture(scope="module")
def journal_files(awkward_dir):
    return read_dicts(awkward_dir, "journal_files")


@pytest.fixture(scope="module")
def category_files(awkward_dir):
    return read_dicts(awkward_dir, "category_files")


def test_journal_upload(spark, awkward_dir, journal_files):
    stored_df = uploads.upload_journal_files(spark, awkward_dir)
    assert to_multiset(stored_df) == to_multiset(
        expected_stored_journals(journal_files)
    )


def test_category_upload(spark, awkward_dir, category_files):
    stored_df = uploads.upload_category_files(spark, awkward_dir)
    assert to_multiset(stored_df) == to_multiset(
        expected_stored_assignments(category_files)
    )


def test_streamed_category_upload(spark, awkward_dir, category_files):
    counts = Counter(
        (row["source_no"], row["category"], row["upload_no"])
        for row in expected_stored_assignments(category_files)
        if row["category"] is not None
    )
    expected = [(*key, count) for key, count in counts.items()]
    assert to_multiset(
        streams.stream_category_uploads(spark, awkward_dir)
    ) == to_multiset(expected)


def test_status_report(spark, awkward_dir, journal_files, category_files):
    def expected_status(kind, file, parse):
        records = parse(file["file_text"])
        count = None if records is None else len(records)
        return kind, file["file_id"], file["source_no"], records is not None, count

    expected = [expected_status("journal", file, csv_records) for file in journal_files]
    expected += [
        expected_status("category", file, json_records) for file in category_files
    ]
    report = uploads.upload_status_report(spark, awkward_dir).collect()
    assert to_multiset(row[:-1] for row in report) == to_multiset(expected)
    assert all((row.reason is None) == row.accepted for row in report)


def test_file_profile(spark, awkward_dir, journal_files):
    records = [
        row for file in journal_files for row in csv_records(file["file_text"]) or ()
    ]

    def profile_column(header):
        cells = [row[HEADERS[header]] for row in records]
        counts = Counter(cell for cell in cells if cell not in MISSING_MARKERS)
        top_value = min(counts, key=lambda cell: (-counts[cell], cell))
        return (
            header,
            len(cells),
            counts.total(),
            len(counts),
            top_value,
            counts[top_value],
        )

    assert to_multiset(
        profiles.profile_journal_files(spark, awkward_dir)
    ) == to_multiset(map(profile_column, HEADERS))


def test_profiles_all_input_columns(spark, journal_files, tmp_path):
    texts = [file["file_text"] for file in journal_files]
    texts += [
        'N,Void,N,Mixed,One\n" 1.",NA,x,1,7\n.5e1,,y,1e\n-2\n1',
        "Only a header,N",
    ]
    files_df = make_table_df(
        spark, "journal_files", *({"file_text": text} for text in texts)
    )
    files_df.write.parquet(table_path(tmp_path, "journal_files"))
    tables = list(filter(None, map(csv_lines, texts)))

    def profile_column(name):
        matching_tables = [
            (header.index(name), rows) for header, *rows in tables if name in header
        ]
        cells = [
            row[col_index]
            for col_index, rows in matching_tables
            for row in rows
            if col_index < len(row)
        ]
        counts = Counter(cell for cell in cells if cell not in MISSING_MARKERS)
        totals = (
            len(matching_tables),
            sum(len(rows) for _, rows in matching_tables),
            counts.total(),
        )
        if not counts:
            return name, "empty", *totals, *[None] * 10
        try:
            numbers = [float(cell) for cell in counts.elements()]
        except ValueError:
            top_value = min(counts, key=lambda cell: (-counts[cell], cell))
            return (
                name,
                "text",
                *totals,
                len(counts),
                top_value,
                counts[top_value],
                *[None] * 7,
            )
        mean_and_stddev = np.mean(numbers), (
            np.std(numbers, ddof=1) if len(numbers) > 1 else None
        )
        percentiles = np.percentile(numbers, [0, 25, 50, 75, 100])
        return name, "number", *totals, None, None, None, *mean_and_stddev, *percentiles

    expected = map(profile_column, {name for header, *_ in tables for name in header})
    assert to_multiset(
        profiles.profile_delivered_columns(spark, tmp_path)
    ) == to_multiset(expected)


def test_end_to_end_pipelines(spark, data_dir):
    assignments = expected_stored_assignments(read_dicts(data_dir, "category_files"))
    rows = expected_stored_journals(read_dicts(data_dir, "journal_files"))
    rows.sort(key=lambda row: row["source_no"])
    journals = {}
    for row in rows:
        if re.fullmatch(
            r"\d{4}-\d{3,4}X?(\s*,\s*\d{4}-\d{3,4}X?)*", row["journal_ids"], re.ASCII
        ):
            journals.setdefault(row["journal_ids"], row)

    def get_subjects(journal_ids):
        lookup_keys = [journal_ids.lower(), *journal_ids.lower().split(", ")]
        ranked_matches = [
            ((row["source_no"], lookup_keys.index(row["journal_ids"].lower())), row)
            for row in assignments
            if row["journal_ids"].lower() in lookup_keys
            and None not in (row["category"], row["area"])
        ]
        best_rank = min((rank for rank, _ in ranked_matches), default=None)
        quartiles = {
            row["category"]: row["quartile"]
            for rank, row in ranked_matches
            if rank == best_rank
        }
        return quartiles, {
            row["area"] for rank, row in ranked_matches if rank == best_rank
        }

    def is_q1_or_unranked_in_oncology(journal_ids):
        quartiles, _ = get_subjects(journal_ids)
        return any(
            name.lower() == "oncology" and quartiles[name] in ("Q1", None)
            for name in quartiles
        )

    expected = [
        [journals[journal_ids][field] for field in VERSION_FIELDS]
        for journal_ids in filter(is_q1_or_unranked_in_oncology, journals)
    ]
    assert expected
    assert to_multiset(uploads.load_and_query_catalog(spark, data_dir)) == to_multiset(
        expected
    )

    expected = []
    for journal_ids, first_row in journals.items():
        journal_rows = [row for row in rows if row["journal_ids"] == journal_ids]
        version_rows = [
            row
            for row in journal_rows
            if all(row[name] == first_row[name] for name in VERSION_FIELDS)
        ]
        languages = [
            name.strip() for row in version_rows for name in row["languages"].split(",")
        ]
        entity = first_row | {"languages": list(dict.fromkeys(filter(None, languages)))}
        quartiles, areas = get_subjects(journal_ids)
        matched_areas = {"clinical care", "computing"} & set(map(str.lower, areas))
        if matched_areas and any(
            "cc by-nc" in row["license"].lower() for row in journal_rows
        ):
            expected.append(
                [*map(entity.get, FIELDS), sorted(quartiles.items()), sorted(areas)]
            )
    assert expected
    assert to_multiset(uploads.load_graph_and_query(spark, data_dir)) == to_multiset(
        expected
    )


def test_pipeline_validates_both_targets_before_writing(spark, awkward_dir, tmp_path):
    with pytest.raises(UnsupportedLocationError):
        uploads.load_and_query_catalog(
            spark, awkward_dir, journal_target=str(tmp_path), category_target=" "
        )
    assert list(tmp_path.iterdir()) == []
