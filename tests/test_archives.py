"""Tests for compressed files and JSON Lines. All files, including corrupt ones, are synthetic."""

import bz2
import gzip
import io
import json
import lzma
import zipfile

import pytest
from serialis.sources.archives import read_texts
from tests.support import make_csv_text, make_df, make_category_record, values


def zipped(*contents):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for i, content in enumerate(contents):
            archive.writestr(f"member{i}", content)
    return buffer.getvalue()


COMPRESSORS = {
    "gz": gzip.compress,
    "bz2": bz2.compress,
    "xz": lzma.compress,
    "ZIP": zipped,
}
RECORDS = [
    make_category_record(["1000-0000"], [(name, "Q1")])
    for name in ("Sleep", "Line\u2028\nbreak")
]
JSONL_BYTES = "\r\n \n".join(
    json.dumps(record, ensure_ascii=False) for record in RECORDS
).encode()


def write_input_files(folder, files):
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return folder


def test_reads_intact_archives_and_flags_corrupt_or_oversized_ones(spark):
    text = make_csv_text("Études", "😀")
    files = [("two.zip", zipped(b"a", b"b")), ("plain.gz", text.encode())]
    for extension, compress in COMPRESSORS.items():
        compressed = compress(text.encode())
        files += [
            (f"{size}.{extension}", compressed[:size])
            for size in range(len(compressed))
        ]
        files += [
            (f"whole.{extension}", compressed),
            (f"bomb.{extension}", compress(bytes(10**6))),
        ]
    results = read_texts(
        make_df(spark, "file_name string, content binary", files), 10**5
    ).collect()

    assert len(results) == len(files)
    for name, file_text, error, is_large in results:
        stem = name.partition(".")[0]
        assert file_text == (text if stem == "whole" else None)
        assert (bool(is_large), bool(error)) == (
            stem == "bomb",
            stem not in ("whole", "bomb"),
        )
