"""Indexed WARC archives that support reading selected records without a full scan.

Each archive gets a unique file name and belongs to a collection only once the index references it.
Spark commits the index, so files left by failed or duplicate task attempts are never read.
"""

import math
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from serialis.llm.batches import slice_by_size, slice_by_text_bytes, valid_text
from serialis.llm.tables import lookup_join
from serialis.llm.warc_format import (
    coalesce_ranges,
    decode_record,
    encode_record,
    escape_header_uri,
    build_http_header,
    record_id,
)
from serialis.operators.keyed import skew_join
from serialis.sources.folders import Folder

_PAGE_FIELDS = {"page_id": pa.int64(), "url": pa.string(), "record_type": pa.string()}
_LOCATION_FIELDS = {"archive": pa.string(), "offset": pa.int64(), "length": pa.int64()}
INDEX_SCHEMA = pa.schema(
    _PAGE_FIELDS
    | {"payload_digest": pa.string(), "payload_bytes": pa.int64()}
    | _LOCATION_FIELDS
)
RECORDS_SCHEMA = pa.schema(
    _PAGE_FIELDS | {"refers_to": pa.int64(), "payload": pa.binary()}
)

_RECORDS_PER_ARCHIVE = 100_000
_COMPRESSION_LEVEL = 1
# Reading through a gap of up to this size is cheaper than issuing another request.
_MAX_GAP_BYTES = 256 << 10
_REQUEST_BYTES = 8 << 20
_TASK_BYTES = 128 << 20


def _resolve_filesystem(location: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(
        quote(location.replace("s3a://", "s3://"), ":/@")
    )


def _encode_page(page: dict, date: str) -> bytes:
    digest = page["payload_digest"]
    fields = {
        "WARC-Type": page["record_type"],
        "WARC-Record-ID": record_id(f"{date}/{page['page_id']}/{digest}"),
        "WARC-Date": date,
        "WARC-Target-URI": escape_header_uri(page["url"]),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    block = build_http_header(page["payload_bytes"])
    if page["record_type"] == "response":
        return encode_record(fields, block + page["payload"], _COMPRESSION_LEVEL)
    fields |= {
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "WARC-Refers-To": record_id(f"{date}/{page['first_id']}/{digest}"),
        "WARC-Refers-To-Target-URI": escape_header_uri(page["first_url"]),
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": page["first_id"],
    }
    return encode_record(fields, block, _COMPRESSION_LEVEL)


def _write_archives(
    location: str, date: str, archive_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Stream a partition's pages into archives, yielding each one's index rows after closing it."""
    fs, folder = _resolve_filesystem(location)
    pages = chain.from_iterable(
        batch[chunk].to_pylist()
        for batch in batches
        for chunk in slice_by_text_bytes(batch["payload"])
    )
    for first_page in pages:
        name = f"{uuid.uuid4().hex}.warc.gz"
        index_rows = []
        warcinfo = {
            "WARC-Type": "warcinfo",
            "WARC-Record-ID": record_id(name),
            "WARC-Date": date,
            "WARC-Filename": name,
            "Content-Type": "application/warc-fields",
        }
        with fs.open_output_stream(f"{folder}/{name}", None, _REQUEST_BYTES) as archive:
            archive.write(
                encode_record(warcinfo, b"software: serialis\r\n", _COMPRESSION_LEVEL)
            )
            for page in chain([first_page], pages):
                offset, length = archive.tell(), archive.write(_encode_page(page, date))
                del page["payload"]
                index_rows.append(
                    page | {"archive": name, "offset": offset, "length": length}
                )
                if (
                    offset + length >= archive_bytes
                    or len(index_rows) == _RECORDS_PER_ARCHIVE
                ):
                    break
        yield pa.RecordBatch.from_pylist(index_rows, INDEX_SCHEMA)


def _fetch_records(
    location: str, spans: set[tuple[str, int, int]]
) -> dict[tuple, tuple[dict, bytes]]:
    """Fetch and decode the record at each (archive, offset, length), coalescing nearby reads."""
    fs, folder = _resolve_filesystem(location)
    records = {}
    for name, archive_spans in groupby(sorted(spans), lambda span: span[0]):
        with fs.open_input_file(f"{folder}/{name}") as archive:
            ranges = [span[1:] for span in archive_spans]
            for group in coalesce_ranges(ranges, _MAX_GAP_BYTES, _REQUEST_BYTES):
                start = group[0][0]
                data = memoryview(archive.read_at(sum(group[-1]) - start, start))
                for offset, length in group:
                    records[name, offset, length] = decode_record(
                        data[offset - start :][:length]
                    )
    return records


def _read_records(
    location: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = (
            batch["payload_bytes"].to_numpy() + batch["own"].field("length").to_numpy()
        )
        for chunk in slice_by_size(sizes, _REQUEST_BYTES):
            record_spans, payload_spans = (
                [tuple(span.values()) for span in batch[name][chunk].to_pylist()]
                for name in ("own", "holder")
            )
            records = _fetch_records(location, {*record_spans, *payload_spans})
            header_names = (
                "Page-ID",
                "WARC-Target-URI",
                "WARC-Type",
                "Refers-To-Page-ID",
            )
            columns = [
                pa.array([records[span][0].get(name) for span in record_spans])
                for name in header_names
            ]
            payloads = pa.array(
                [records[span][1] for span in payload_spans], pa.binary()
            )
            yield pa.record_batch([*columns, payloads], RECORDS_SCHEMA.names).cast(
                RECORDS_SCHEMA
            )


class WarcCollection:
    """A folder of ``archives`` and their ``index``, on storage accessible to Spark and pyarrow."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._folder = Folder(spark, location)

    def write(
        self,
        pages: DataFrame,
        min_revisit_bytes: int = 100,
        archive_bytes: int = 1 << 30,
        captured_at: datetime | None = None,
    ) -> None:
        """Write a new collection with one record per page (``page_id``, ``url``, ``html``).

        Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id
        is stored in full and the others become revisit records. Rows that tie for that id or have
        a null id are also stored in full. Null HTML becomes an empty payload, and a null URL is
        written as ``about:blank``. Records are never split, regardless of size. Empty input
        produces an empty collection.
        """
        payload = valid_text("html").cast("binary")
        records = pages.select(
            F.col("page_id").cast("bigint"),
            F.make_valid_utf8(F.col("url").cast("string")).alias("url"),
            payload.alias("payload"),
            F.sha2(payload, 256).alias("payload_digest"),
            F.length(payload).cast("bigint").alias("payload_bytes"),
        )
        duplicate_payloads = (
            records.where(
                F.isnotnull("page_id") & (F.col("payload_bytes") >= min_revisit_bytes)
            )
            .groupBy("payload_digest")
            .agg(
                F.min(F.struct("page_id", "url")).alias("first"),
                F.count("*").alias("pages"),
            )
            .where("pages > 1")
            .selectExpr(
                "payload_digest", "first.page_id AS first_id", "first.url AS first_url"
            )
        )
        record_type = F.when(F.col("page_id") > F.col("first_id"), "revisit").otherwise(
            "response"
        )
        records = lookup_join(records, duplicate_payloads, "payload_digest", "left")

        date = (
            f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
        )
        self._folder.create_folder("archives")
        write_partition = partial(
            _write_archives, self._folder.path("archives"), date, archive_bytes
        )
        index = records.withColumn("record_type", record_type).mapInArrow(
            write_partition, from_arrow_schema(INDEX_SCHEMA)
        )
        index.write.parquet(self._folder.path("index"))

    def index(self) -> DataFrame:
        """Return the index, with one ``INDEX_SCHEMA`` row per record."""
        return self._spark.read.schema(from_arrow_schema(INDEX_SCHEMA)).parquet(
            self._folder.path("index")
        )

    def read(self, condition: Column | str = "true") -> DataFrame:
        """Read the records whose index rows match ``condition``, as ``RECORDS_SCHEMA`` rows.

        Revisit records are resolved to their full payload.
        """
        index = self.index()
        span = F.struct(*_LOCATION_FIELDS)
        selected = index.where(condition).withColumn("own", span)
        is_revisit = F.col("record_type") == "revisit"
        responses_by_digest = index.where(~is_revisit).groupBy("payload_digest")
        payload_spans = responses_by_digest.agg(F.min(span).alias("holder"))
        revisits = skew_join(
            selected.where(is_revisit), payload_spans, ["payload_digest"]
        )
        requests = revisits.unionByName(
            selected.where(~is_revisit).withColumn("holder", span)
        )

        # Index rows are tiny, so size the partitions by the payloads they reference.
        total_bytes = selected.agg(F.sum("payload_bytes")).first()[0] or 0
        parallelism = self._spark.sparkContext.defaultParallelism
        read_partition = partial(_read_records, self._folder.path("archives"))
        return (
            requests.select("own", "holder", "payload_bytes")
            .repartitionByRange(
                max(parallelism, math.ceil(total_bytes / _TASK_BYTES)), "own"
            )
            .sortWithinPartitions("own")
            .mapInArrow(read_partition, from_arrow_schema(RECORDS_SCHEMA))
        )
