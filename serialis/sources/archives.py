"""Readers for compressed and JSON Lines input files, detected by file extension.

Tasks decompress archives as streams with bounded memory, regardless of the declared size.
A codec error is recorded as that file's rejection reason instead of failing the job.
"""

import bz2
import gzip
import io
import json
import lzma
import re
import sys
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from serialis.sources.folders import qualify_path
from serialis.sources.large_files import NOT_UTF8_REASON, CorruptFileError
from serialis.sources.workspace import create_intermediate_folder

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

INVALID_JSON_LINES_REASON = "a line is not one JSON record"

_CORRUPT_ARCHIVE_REASON = "archive is cut short or damaged"
# Exceptions the codecs raise on corrupt data. gzip and bzip2 raise ``OSError``; an encrypted zip
# file raises ``RuntimeError``.
_CODEC_ERRORS = (
    EOFError,
    OSError,
    zlib.error,
    lzma.LZMAError,
    zipfile.BadZipFile,
    RuntimeError,
)
_CHUNK_BYTES = 8 << 20
_TEXT_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "file_text": pa.string(),
        "damage": pa.string(),
        "is_large": pa.bool_(),
    }
)


def _open_single_zip_member(packed: BinaryIO) -> BinaryIO:
    archive = zipfile.ZipFile(packed)
    members = [member for member in archive.infolist() if not member.is_dir()]
    if len(members) != 1:
        raise CorruptFileError(f"archive holds {len(members)} files, not one")
    return archive.open(members[0])


CODECS = {
    "gz": gzip.open,
    "bz2": bz2.open,
    "xz": lzma.open,
    "zip": _open_single_zip_member,
}


def _extension(file_name: str) -> str:
    return file_name.rpartition(".")[2].lower()


def is_json_lines(file_name: str) -> bool:
    """Return whether the file name has a JSON Lines extension, compressed or not."""
    return (
        re.search(rf"\.(jsonl|ndjson)(\.({'|'.join(CODECS)}))?\Z", file_name.lower())
        is not None
    )


def _iter_decompressed_chunks(file_name: str, packed: BinaryIO) -> Iterator[bytes]:
    """Yield a file's decompressed bytes in chunks, validating an archive through to its end."""
    try:
        stream = (
            CODECS[_extension(file_name)](packed)
            if _extension(file_name) in CODECS
            else packed
        )
        while chunk := stream.read(_CHUNK_BYTES):
            yield chunk
    except _CODEC_ERRORS as error:
        # An error with an errno comes from the storage layer, so re-raise it to retry the task.
        if getattr(error, "errno", None):
            raise
        raise CorruptFileError(_CORRUPT_ARCHIVE_REASON) from error


def _json_lines_to_array(text: str) -> str:
    lines = [line for line in text.split("\n") if line.strip(" \t\r")]
    try:
        for line in lines:
            json.loads(line, parse_int=str)
    except (ValueError, RecursionError):
        raise CorruptFileError(INVALID_JSON_LINES_REASON) from None
    return f"[{','.join(lines)}]"


def _read_text(file_name: str, content: bytes, max_bytes: int) -> dict:
    decompressed = bytearray()
    try:
        if not content and _extension(file_name) in CODECS:
            raise CorruptFileError(_CORRUPT_ARCHIVE_REASON)
        for chunk in _iter_decompressed_chunks(file_name, io.BytesIO(content)):
            decompressed += chunk
            if len(decompressed) > max_bytes:
                return {"is_large": True}
        text = decompressed.decode()
        return {
            "file_text": (
                _json_lines_to_array(text) if is_json_lines(file_name) else text
            )
        }
    except UnicodeDecodeError:
        return {"damage": NOT_UTF8_REASON}
    except CorruptFileError as error:
        return {"damage": str(error)}


def read_texts(files: DataFrame, max_bytes: int) -> DataFrame:
    """Decode each ``file_name`` and ``content`` into ``file_text``, or an error in ``damage``.

    JSON Lines files are converted to JSON array text. If a file decompresses to more than
    ``max_bytes``, both columns are null and ``is_large`` is set.
    """

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_name, content in zip(
                batch["file_name"].to_pylist(), batch["content"]
            ):
                row = {"file_name": file_name} | _read_text(
                    file_name, content.as_py(), max_bytes
                )
                yield pa.RecordBatch.from_pylist([row], _TEXT_SCHEMA)

    schema = "file_name string, file_text string, damage string, is_large boolean"
    return files.select("file_name", "content").mapInArrow(decode_batches, schema)


def get_task_file_system(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a fully qualified path to a PyArrow file system and path for use in Python tasks."""
    return pyarrow.fs.FileSystem.from_uri(quote(path.replace("s3a://", "s3://"), ":/@"))


def ensure_decompressed(spark: SparkSession, path: str) -> str:
    """Return the path of a decompressed copy in scratch space, or ``path`` if it is not compressed.

    Archives are not splittable, so a single task streams the file into a copy that can then be read
    in parallel. Raises ``CorruptFileError`` if the archive is truncated or corrupt.
    """
    if _extension(path) not in CODECS:
        return path
    path, output_dir = (
        qualify_path(spark, path),
        create_intermediate_folder(spark).location,
    )

    def decompress(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Each task attempt writes to its own file.
        output_path = f"{output_dir}/{uuid.uuid4().hex}"
        reason = ""
        (src_fs, src_path), (dst_fs, dst_path) = get_task_file_system(
            path
        ), get_task_file_system(output_path)
        with src_fs.open_input_file(src_path) as src, dst_fs.open_output_stream(
            dst_path
        ) as dst:
            try:
                for chunk in _iter_decompressed_chunks(path, src):
                    dst.write(chunk)
            except CorruptFileError as error:
                reason = str(error)
        yield pa.record_batch({"copy": [output_path], "damage": [reason]})

    result_df = spark.range(1, numPartitions=1).mapInArrow(
        decompress, "copy string, damage string"
    )
    ((output_path, reason),) = result_df.collect()
    if reason:
        raise CorruptFileError(reason)
    return output_path
