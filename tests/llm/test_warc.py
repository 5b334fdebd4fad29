import gzip
import hashlib
import random
import re

import pytest

from serialis.llm.warc import WarcCollection
from serialis.llm.warc_format import coalesce_ranges, decode_record, encode_record
from tests.llm.support import generate_text, with_conflicting_columns
from tests.support import to_multiset, make_df

URL = "https://example.org/a"
# Synthetic inputs: a payload that mimics WARC record framing and a URL that injects a header field.
FAKE_HEADER_PAYLOAD = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n" * 5
HEADER_INJECTION_URL = "https://example.org/é\r\nWARC-Type: revisit"


def make_collection(spark, path, rows, **write_options):
    pages_df = make_df(spark, "page_id bigint, url string, html string", rows)
    collection = WarcCollection(spark, path)
    collection.write(with_conflicting_columns(pages_df), **write_options)
    return collection


def test_pages_round_trip_and_duplicates_become_revisit_records(spark, tmp_path):
    long_page = generate_text(1, 300_000)
    cases = [
        (7, FAKE_HEADER_PAYLOAD, 3),
        (3, FAKE_HEADER_PAYLOAD, None),
        (3, FAKE_HEADER_PAYLOAD, None),
        (9, FAKE_HEADER_PAYLOAD, 3),
        (None, FAKE_HEADER_PAYLOAD, None),
        (10, "é" * 50, None),
        (11, "é" * 50, 10),
        (12, "x" * 99, None),
        (13, "x" * 99, None),
        (14, None, None),
        (15, "", None),
        (2**63 - 1, long_page, None),
    ]
    collection = make_collection(
        spark, tmp_path / "a b", [(page_id, URL, html) for page_id, html, _ in cases]
    )
    assert to_multiset(collection.read()) == to_multiset(
        (
            page_id,
            URL,
            "response" if refers_to is None else "revisit",
            refers_to,
            (html or "").encode(),
        )
        for page_id, html, refers_to in cases
    )
    assert (
        collection.read("page_id = 9").first().payload == FAKE_HEADER_PAYLOAD.encode()
    )


def test_filtered_read_of_random_pages_matches_reference(spark, tmp_path):
    rng = random.Random(3)
    pages = [
        generate_text(seed % 40, 3 * (seed % 40)).encode()
        for seed in rng.sample(range(999), 200)
    ]
    collection = make_collection(
        spark, tmp_path, [(page_id, URL, page) for page_id, page in enumerate(pages)]
    )
    selected_ids = tuple(rng.sample(range(200), 50))
    original_ids = {
        page_id: pages.index(pages[page_id]) if len(pages[page_id]) >= 100 else page_id
        for page_id in selected_ids
    }
    result_df = collection.read(f"page_id IN {selected_ids}").select(
        "page_id", "refers_to", "payload"
    )
    assert to_multiset(result_df) == to_multiset(
        (
            page_id,
            None if original_ids[page_id] == page_id else original_ids[page_id],
            pages[page_id],
        )
        for page_id in selected_ids
    )


def test_index_points_to_valid_warc_records(spark, tmp_path):
    rows = [
        (
            page_id,
            [None, HEADER_INJECTION_URL][page_id % 2],
            generate_text(page_id, 300),
        )
        for page_id in range(40)
    ]
    collection = make_collection(spark, tmp_path, rows, archive_bytes=2500)
    (tmp_path / "archives" / "left-by-a-lost-task.warc.gz").write_bytes(b"\x1f\x8b")
    index = collection.index().collect()
    assert len({entry.archive for entry in index}) > 10

    for entry in index:
        data = (tmp_path / "archives" / entry.archive).read_bytes()
        record = gzip.decompress(data[entry.offset : entry.offset + entry.length])
        _, url, html = rows[entry.page_id]
        assert gzip.decompress(data).startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n")
        assert re.findall(rb"\r\nWARC-Type: (\w+)", record) == [b"response"]
        assert record.endswith(f"\r\n\r\n{html}\r\n\r\n".encode())
        assert (entry.url, entry.payload_digest) == (
            url,
            hashlib.sha256(html.encode()).hexdigest(),
        )
    null_url_df = collection.read("url IS NULL").select("page_id", "url")
    assert to_multiset(null_url_df) == to_multiset(
        (page_id, "about:blank") for page_id in range(0, 40, 2)
    )


def test_empty_input_creates_empty_collection(spark, tmp_path):
    assert make_collection(spark, tmp_path, []).read().collect() == []


def test_coalesces_nearby_ranges_up_to_size_limit():
    ranges = [(0, 10), (10, 10), (25, 10), (35, 10), (100, 90), (190, 1)]
    groups = list(coalesce_ranges(ranges, most_gap=5, most_bytes=40))
    assert groups == [ranges[:3], ranges[3:4], ranges[4:5], ranges[5:]]


def test_decoding_truncated_record_raises():
    with pytest.raises(ValueError, match="damaged"):
        decode_record(encode_record({"WARC-Type": "response"}, b"block", 1)[:-3])
