"""Check that the parsers agree with Python's on synthetic fuzzed and truncated files."""

import json
import random

from serialis.sources import category_json, journal_csv
from tests.brute_force import csv_records, json_records
from tests.support import CSV_HEADER, to_multiset, make_df, make_category_record


def make_files_df(spark, texts):
    return make_df(spark, "file_id bigint, file_text string", enumerate(texts))


def expected_record_counts(texts, parse):
    parsed = enumerate(map(parse, texts))
    return to_multiset(
        (file_id, None if records is None else len(records))
        for file_id, records in parsed
    )


def test_fuzzed_csv_matches_reference_parser(spark):
    rng = random.Random(3)
    tokens = [
        '"',
        '"',
        ",",
        ",",
        ",",
        "\n",
        "\r\n",
        "\r",
        "a",
        " ",
        "\\",
        "é",
        "\u2028",
    ]
    texts = [
        f"{CSV_HEADER}\n" + "".join(rng.choices(tokens, k=rng.randrange(40)))
        for _ in range(3000)
    ]
    files_df = make_files_df(spark, texts)

    counts_df = journal_csv.check_files(files_df).select("file_id", "record_count")
    assert to_multiset(counts_df) == expected_record_counts(texts, csv_records)
    assert to_multiset(journal_csv.parse_files(files_df, "file_id")) == to_multiset(
        (file_id, row_no, *record.values())
        for file_id, text in enumerate(texts)
        for row_no, record in enumerate(csv_records(text) or ())
    )


def test_truncated_or_mutated_json_matches_reference_parser(spark):
    valid_json = json.dumps(
        [
            make_category_record(
                ["1000-0001"], [("Œnology [x]", None)], note={"a": [1.5]}
            ),
            {},
        ]
    )
    texts = [valid_json[:end] for end in range(len(valid_json) + 1)]
    texts += [
        valid_json[:pos] + valid_json[pos + 1 :] for pos in range(len(valid_json))
    ]
    texts += [
        valid_json[:pos] + char + valid_json[pos:]
        for pos in range(len(valid_json) + 1)
        for char in '[]{},"'
    ]
    texts += [
        '[]], "x": [',
        '[], []], "x": [1',
        f'{valid_json}], "complete": true}} junk',
        valid_json * 2,
    ]
    counts_df = category_json.check_files(make_files_df(spark, texts)).select(
        "file_id", "record_count"
    )
    assert to_multiset(counts_df) == expected_record_counts(texts, json_records)


def test_category_name_rejects_objects_and_arrays_but_accepts_json_like_strings(spark):
    names = [{"a": 1}, [], '{"a": 1}', "[<b>]"]
    texts = [json.dumps([make_category_record([], [(name, None)])]) for name in names]
    counts_df = category_json.check_files(make_files_df(spark, texts)).select(
        "file_id", "record_count"
    )
    assert to_multiset(counts_df) == to_multiset(enumerate([None, None, 1, 1]))
