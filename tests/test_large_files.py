"""Tests for splitting one file across tasks. All files, including corrupt ones, are synthetic."""

import csv
import io
import json
import random

import pytest

from serialis import (
    profile_csv_file,
)
from serialis.sources import category_json, journal_csv
from serialis.sources.large_files import CorruptFileError
from tests.brute_force import csv_lines, csv_records, json_records
from tests.support import CSV_HEADER, to_multiset, make_df, make_category_record, values

TEXT_FRAGMENTS = [
    '"',
    ",",
    "\n",
    "\r\n",
    "\n\n",
    "a",
    " ",
    "\\",
    "é",
    "😀",
    "]",
    "},{",
    "NA",
]


@pytest.fixture
def small_blocks(configure):
    configure({"spark.sql.files.maxPartitionBytes": "400"})
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})


@pytest.fixture
def deliver(tmp_path):
    def write_file(content):
        path = tmp_path / f"file{len(list(tmp_path.iterdir()))}"
        path.write_bytes(content if isinstance(content, bytes) else content.encode())
        return str(path)

    return write_file


def generate_edge_case_texts(count):
    rng = random.Random(7)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(8))) for _ in range(count)
    ]
    return [*texts[:-5], 'longer, than\n"a block"\n' * 60, *texts[-4:]]


@pytest.mark.parametrize("line_end", ["\n", "\r\n\r\n"])
def test_csv_is_split_only_at_record_boundaries(spark, deliver, small_blocks, line_end):
    cells = generate_edge_case_texts(270)
    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator=line_end)
    writer.writerow(["Extra\ncolumn", *reversed(journal_csv.HEADERS)])
    writer.writerows(
        cells[start : start + 9 - start % 2] for start in range(0, len(cells), 9)
    )
    text = f"\ufeff{line_end}{buffer.getvalue()}".removesuffix("\n")

    assert to_multiset(
        journal_csv.read_large_file(spark, deliver(text)).records
    ) == to_multiset(
        (row_no, *row.values()) for row_no, row in enumerate(csv_records(text))
    )


@pytest.mark.parametrize("indent", [None, 1])
def test_json_is_split_only_at_record_boundaries(spark, deliver, small_blocks, indent):
    records = [
        make_category_record([text], [(text, None)], [text, None])
        for text in generate_edge_case_texts(20)
    ]
    text = json.dumps(records, indent=indent, ensure_ascii=bool(indent))
    assert to_multiset(
        category_json.read_large_file(spark, deliver(text)).records
    ) == to_multiset(
        (record_no, *row.values()) for record_no, row in enumerate(json_records(text))
    )


def test_whole_file_and_split_readers_agree_on_unescaped_quotes(
    spark, deliver, small_blocks
):
    rng = random.Random(1)
    lines = [
        "".join(rng.choices('"",,a \n\r', k=rng.randrange(12))) for _ in range(900)
    ]
    text = "\n".join(
        [CSV_HEADER, *(line for line in lines if csv_lines(f"{CSV_HEADER}\n{line}"))]
    )
    files_df = journal_csv.open_files(make_df(spark, "file_text string", [[text]]))
    records_df, *count_and_digest = journal_csv.read_large_file(spark, deliver(text))

    expected = to_multiset(
        (row_no, *row.values()) for row_no, row in enumerate(csv_records(text))
    )
    assert (
        to_multiset(records_df)
        == to_multiset(journal_csv.records_in(files_df))
        == expected
    )
    assert count_and_digest == list(files_df.select("record_count", "digest").first())


def test_column_type_inference_uses_all_records(spark, deliver, small_blocks):
    lines = [
        "whole,gap,late,flag,open,word,void,whole",
        *[" +1,1,1,True,true,1,,x"] * 99,
    ]
    profile_df = profile_csv_file(
        spark, deliver("\n".join([*lines, "101,NA,.5,FALSE,,1x"]))
    )
    null_text_stats = [None] * 3
    null_numeric_stats = [None] * 7
    assert to_multiset(profile_df) == to_multiset(
        [
            (
                "whole",
                "integer",
                100,
                100,
                *null_text_stats,
                2.0,
                10.0,
                1.0,
                1.0,
                1.0,
                1.0,
                101.0,
            ),
            (
                "gap",
                "float",
                100,
                99,
                *null_text_stats,
                1.0,
                0.0,
                1.0,
                1.0,
                1.0,
                1.0,
                1.0,
            ),
            (
                "late",
                "float",
                100,
                100,
                *null_text_stats,
                0.995,
                0.05,
                0.5,
                1.0,
                1.0,
                1.0,
                1.0,
            ),
            ("flag", "boolean", 100, 100, 2, "True", 99, *null_numeric_stats),
            ("open", "text", 100, 99, 1, "true", 99, *null_numeric_stats),
            ("word", "text", 100, 100, 2, "1", 99, *null_numeric_stats),
            ("void", "empty", 100, 0, *null_text_stats, *null_numeric_stats),
        ]
    )
    with pytest.raises(CorruptFileError, match="more cells"):
        profile_csv_file(spark, deliver("a\n1,2"))
