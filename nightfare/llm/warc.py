"""Write pages as WARC files and read them record by record, tolerating corrupt data."""

import re
import zlib
from collections.abc import Callable, Iterator
from datetime import datetime
from functools import partial
from io import SEEK_END, BufferedReader, BytesIO
from typing import Any, BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from nightfare.llm.corpus import configure_session, sanitize_text
from nightfare.sources.files import Folder

# An ISO 28500 resource record, without the two CRLFs that terminate it.
_RECORD_TEMPLATE = (
    "WARC/1.1\r\n"
    "WARC-Type: resource\r\n"
    "WARC-Record-ID: <urn:uuid:%s>\r\n"
    "WARC-Date: %s\r\n"
    "WARC-Target-URI: %s\r\n"
    "Content-Type: text/html; charset=utf-8\r\n"
    "Content-Length: %d\r\n"
    "\r\n"
)
_RECORD_END = b"\r\n\r\n"
_WARC_MAGIC = b"WARC/1."
_GZIP_MAGIC = b"\x1f\x8b\x08"
_RECORD_START_PATTERN = re.compile(re.escape(_WARC_MAGIC) + b"|" + _GZIP_MAGIC)
_HEADER_FIELD_PATTERN = re.compile(rb"\r\n([\w-]+):[ \t]*([^\r\n]*)")
# Matches the header terminator, or a marker showing that the header is truncated.
_HEADER_END_PATTERN = re.compile(rb"\r\n\r\n|WARC/1\.[01]\r\n|\0")
_GZIP_WBITS = zlib.MAX_WBITS | 16
_HEADER_STEP_BYTES = 2**8
_MAX_UNPARSED_BYTES = 2**23
_STEP_BYTES = 2**14
_READ_BYTES = 2**23
_BYTES_PER_BATCH = 2**21
_RECORDS_PER_BATCH = 256

_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "record_id": pa.string(),
        "target_uri": pa.string(),
        "record": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime,
    records_per_file: int = 2_000,
    compressed: bool = False,
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to a new directory.

    There is no shuffle: each task writes its own rows using Spark's file names. ``captured_at`` is
    in UTC. Nulls are written as empty strings, control characters in URLs become spaces, and
    duplicate rows produce identical records. Other columns are ignored. If ``compressed`` is set,
    each record is a gzip member.
    """
    url = sanitize_text("url")
    body = sanitize_text("html")
    record_hash = F.md5(
        F.concat_ws(" ", F.col("page_id").cast("string"), url, F.xxhash64(body))
    )
    header = F.format_string(
        _RECORD_TEMPLATE,
        F.regexp_replace(record_hash, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"),
        F.lit(f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"),
        F.regexp_replace(url, r"\p{Cntrl}", " "),
        F.octet_length(body),
    )
    records = pages.select(F.concat(header, body).alias("record"))
    line_sep = _RECORD_END.decode()
    if compressed:
        configure_session(pages.sparkSession)
        members = F.arrow_udf(_gzip_members, "binary")(F.col("record").cast("binary"))
        records = records.select(members.cast("string"))
        line_sep = "\0"
    records.write.option("maxRecordsPerFile", records_per_file).text(
        output_dir, lineSep=line_sep
    )


def _gzip_members(records: pa.Array) -> pa.Array:
    """Terminate and gzip each record, dropping the final zero byte that ``lineSep`` writes back.

    That byte is the high byte of the gzip size field. It is nonzero for records of 16 MB or more,
    so an empty member is appended to those.
    """
    empty_member = zlib.compress(b"", wbits=_GZIP_WBITS)
    members = (
        zlib.compress(record + _RECORD_END, wbits=_GZIP_WBITS)
        for record in records.to_pylist()
    )
    return pa.array(
        [(member + empty_member if member[-1] else member)[:-1] for member in members],
        pa.binary(),
    )


def read_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read files recursively, returning each one's relative path (``archive``) and ``content``.

    As usual in Spark, names starting with ``_`` or ``.`` are skipped. Each task loads one whole
    file at a time, and Spark cannot read files larger than 2 GB. For large files, use
    ``stream_records``.
    """
    return _read_files_recursively(spark, input_dir).select("archive", "content")


def split_records(archives: DataFrame) -> DataFrame:
    """Return each raw ``record`` with its ``archive``, ``offset``, ``record_id``, ``target_uri``.

    Records may be uncompressed or individual gzip members. Malformed data is also returned as a
    row that extends to the next apparent record start, split into further rows beyond 8 MB, so the
    rows cover every byte of the archive. Headers may be any length, and unparseable fields are
    null. Null or empty content produces no rows, as does an empty DataFrame.
    """
    configure_session(archives.sparkSession)
    files = archives.select(F.col("archive").cast("string"), "content")
    return files.mapInArrow(
        partial(_split_files, BytesIO), from_arrow_schema(_RECORD_SCHEMA)
    )


def stream_records(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream files of any size into ``split_records`` rows without loading them fully into memory.

    Spark lists the files and distributes them to tasks, which read a few megabytes at a time.
    PyArrow on the executors must be able to access the directory, e.g. on a shared disk, HDFS or a
    common object store. Use ``read_archives`` for file systems that only Spark supports.
    """
    configure_session(spark)
    files = _read_files_recursively(spark, input_dir).select("archive", "path")
    return files.mapInArrow(
        partial(_split_files, _open_path), from_arrow_schema(_RECORD_SCHEMA)
    )


def resolve_file_system(path: str) -> tuple[FileSystem, str]:
    """Resolve a full Spark path for PyArrow, URL-encoding it and mapping ``s3a`` to ``s3``."""
    return FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", path), safe="/:@"))


def _read_files_recursively(spark: SparkSession, input_dir: str) -> DataFrame:
    root = Folder(spark, input_dir).location.rstrip("/") + "/"
    path = F.col("path")
    relative_path = F.when(
        path.startswith(root), F.substr(path, F.lit(len(root) + 1))
    ).otherwise(path)
    files = spark.read.load(input_dir, "binaryFile", recursiveFileLookup=True)
    return files.withColumn("archive", relative_path)


def _open_path(path: str) -> BinaryIO:
    fs, fs_path = resolve_file_system(path)
    return BufferedReader(fs.open_input_file(fs_path), _READ_BYTES)


def _split_files(
    open_file: Callable[[Any], BinaryIO], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, batch_bytes = [], 0
    for archive, source in (row for batch in batches for row in zip(*batch.columns)):
        with open_file(source.as_py()) as file:
            for record in _ArchiveReader(file).records():
                rows.append({"archive": archive.as_py(), **record})
                batch_bytes += len(record["record"])
                if batch_bytes >= _BYTES_PER_BATCH or len(rows) == _RECORDS_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


class _ArchiveReader:
    """WARC file reader that keeps roughly one record in memory at a time."""

    def __init__(self, file: BinaryIO) -> None:
        self._file = file
        self._size = file.seek(0, SEEK_END)

    def records(self) -> Iterator[dict]:
        start = 0
        while start < self._size:
            parse = (
                self._gzip_member
                if self._holds(_GZIP_MAGIC, start)
                else self._plain_record
            )
            fields, end = parse(start)
            end = end or self._next_start(start + 1)
            yield {
                "offset": start,
                "record_id": fields.get(b"warc-record-id"),
                "target_uri": fields.get(b"warc-target-uri"),
                "record": self._read(start, end - start),
            }
            start = end

    def _read(self, start: int, length: int) -> bytes:
        self._file.seek(min(start, self._size))
        return self._file.read(length)

    def _holds(self, marker: bytes, start: int) -> bool:
        return self._read(start, len(marker)) == marker

    def _next_start(self, start: int) -> int:
        """Return the offset of the next apparent record, or the scan limit if none is found."""
        limit = min(start + _MAX_UNPARSED_BYTES, self._size)
        for offset in range(start, limit, _STEP_BYTES):
            if match := _RECORD_START_PATTERN.search(
                self._read(offset, _STEP_BYTES + len(_WARC_MAGIC))
            ):
                return offset + match.start()
        return limit

    def _head(self, start: int) -> bytes:
        """Read a chunk at ``start``, including the full header if a valid one begins there."""
        head = self._read(start, _STEP_BYTES)
        if head.startswith(_WARC_MAGIC) and _RECORD_END not in head:
            for offset in range(start + 1, self._size, _STEP_BYTES):
                if match := _HEADER_END_PATTERN.search(
                    self._read(offset, 2 * _STEP_BYTES)
                ):
                    is_valid = match[0] == _RECORD_END
                    return (
                        self._read(start, offset + match.end() - start)
                        if is_valid
                        else head
                    )
        return head

    def _plain_record(self, start: int) -> tuple[dict[bytes, str], int | None]:
        """Return a record's header fields, and its end offset if Content-Length is correct."""
        head = self._head(start)
        fields, header_length = _parse_header(head)
        if head.find(_WARC_MAGIC, 0, header_length) > 0:
            # The leading bytes are malformed; the parsed header belongs to the next record.
            return {}, None
        content_length = fields.get(b"content-length", "").strip()
        if not re.fullmatch("[0-9]{1,15}", content_length):
            return fields, None
        end = start + header_length + int(content_length)
        return fields, end + len(_RECORD_END) if self._holds(_RECORD_END, end) else None

    def _gzip_member(self, start: int) -> tuple[dict[bytes, str], int | None]:
        """Return a gzipped record's header fields, and its end offset if it fully decompresses."""
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        head = bytearray()
        offset = start
        # Decompress the header in small chunks so it is not lost if later data is corrupt.
        in_header = True
        try:
            while not decompressor.eof and offset < self._size:
                chunk = self._read(
                    offset, _HEADER_STEP_BYTES if in_header else _STEP_BYTES
                )
                decompressed = decompressor.decompress(chunk)
                offset += len(chunk)
                if in_header:
                    head += decompressed
                    is_incomplete = (
                        _RECORD_END not in head[-len(decompressed) - len(_RECORD_END) :]
                    )
                    in_header = is_incomplete and head.startswith(
                        _WARC_MAGIC[: len(head)]
                    )
        except zlib.error:
            return _parse_header(head)[0], None
        return _parse_header(head)[0], (
            offset - len(decompressor.unused_data) if decompressor.eof else None
        )


def _parse_header(head: bytes | bytearray) -> tuple[dict[bytes, str], int]:
    """Return the fields (keyed by lowercase name) and length of the header that starts ``head``."""
    end = head.find(_RECORD_END)
    matches = _HEADER_FIELD_PATTERN.findall(head, 0, max(end, 0))
    fields = {name.lower(): value.decode(errors="replace") for name, value in matches}
    return fields, end + len(_RECORD_END)
