"""Write pages to web archives (WARC 1.1) and read any archive as a DataFrame of size-limited chunks.

Payloads are streamed as rows keyed by record ID and chunk number, each with a running digest.
Reading a record of any size needs memory for only one chunk, and its last row summarizes the whole
record without a shuffle. Tasks open files through Arrow, which supports local and mounted folders,
HDFS and common object stores. Each file is processed by a single task.
"""

import base64
import gzip
import hashlib
import io
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    format_string,
    isnotnull,
    isnull,
    lit,
    md5,
    octet_length,
    regexp_replace,
    sha2,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from wardlake.operators.joins import lookup
from wardlake.operators.sparse_joins import sparse_lookup
from wardlake.storage.folders import Folder
from wardlake.storage.scratch import materialize

RESPONSE, REVISIT = "response", "revisit"

CHUNK_BYTES = 2**16
MIN_REVISIT_BYTES = 100

CHUNK_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "chunk_no": pa.int64(),
        "data": pa.binary(),
        "bytes_so_far": pa.int64(),
        "sha256_so_far": pa.string(),
        "is_last": pa.bool_(),
        "headers": pa.map_(pa.string(), pa.string()),
        "problem": pa.string(),
    }
)

_PAGE_ID_HEADER = "Page-ID"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_RECORD_END = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_WBITS = 16 + zlib.MAX_WBITS

_MAX_HEADER_BYTES = 2**24
_BATCH_BYTES = 2**23
_BATCH_ROWS = 4096
_BUFFER_BYTES = 2**20


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    compression_level: int = 1,
) -> int:
    """Write one record per row of `pages` (page_id, url, html) to a new folder and return the record count.

    Payloads of at least `min_revisit_bytes` are deduplicated: the smallest page_id is written as a
    response and the rest as revisits referencing it. A null html becomes an empty payload, a null
    url becomes `about:blank`, and a row with a null page_id is always a response. Duplicate rows
    produce duplicate records. Other columns are ignored.

    Each task writes one `.warc.gz` with one gzip member per record. The file is renamed to its final
    path only once complete, so a retried task overwrites its output without duplicating records.
    """
    target = Folder(pages.sparkSession, folder)
    if target.names():
        raise FileExistsError(f"{folder} is not empty")
    target.create()
    uri = target.uri()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            {"records": [_write_file(batches, uri, compression_level)]}
        )

    records_df = _with_revisit_references(pages, min_revisit_bytes)
    headers = (
        _format_record_headers(captured_at or datetime.now(UTC))
        .cast("binary")
        .alias("head")
    )
    body = when(isnull("refers_to"), col("payload")).otherwise(b"").alias("body")
    return (
        records_df.select(headers, body)
        .mapInArrow(write_partition, "records long")
        .agg(F.sum("records"))
        .first()[0]
        or 0
    )


def read_chunks(
    spark: SparkSession, folder: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read the payloads of all `.warc` and `.warc.gz` files under a folder as `CHUNK_SCHEMA` rows.

    Every record produces at least one row. Its last row contains the `headers`, keyed by lowercase
    name, and any `problem`: a truncated payload or a digest mismatch. If the rest of a file cannot
    be parsed, its output ends with a row that has a `problem` and a null record ID. HTTP headers
    are excluded from the payload.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths = (path for batch in batches for path in batch["path"].to_pylist())
        return _to_record_batches(
            row for path in paths for row in _read_file_chunks(path, chunk_bytes)
        )

    files_df = spark.read.format("binaryFile").load(
        folder, recursiveFileLookup=True, pathGlobFilter="*.{warc,warc.gz}"
    )
    # Only the paths are scanned, but Spark still partitions them by file size.
    return files_df.select("path").mapInArrow(
        read_partition, from_arrow_schema(CHUNK_SCHEMA)
    )


def build_page_index(chunks_df: DataFrame) -> DataFrame:
    """Build an index with one row per response or revisit record.

    The columns are page_id, payload_bytes, payload_digest, record_type, refers_to, url and problem.
    Size and SHA-256 are computed from the bytes actually read. Revisits take both from the referenced
    response, or null if it is missing from `chunks_df`. File-level errors also produce a row.
    """
    headers = col("headers")
    should_index = col("is_last") & (
        col("record_type").isin(RESPONSE, REVISIT) | isnotnull("problem")
    )
    last_chunks_df = chunks_df.where(should_index).select(
        struct(
            headers[_PAGE_ID_HEADER.lower()].try_cast("long").alias("page_id"),
            col("bytes_so_far").alias("payload_bytes"),
            col("sha256_so_far").alias("payload_digest"),
        ).alias("own"),
        "record_id",
        "record_type",
        headers["warc-refers-to"].alias("original_id"),
        headers["warc-target-uri"].alias("url"),
        "problem",
    )
    records_df = materialize(last_chunks_df, "records")
    responses_df = (
        records_df.where(col("record_type") == RESPONSE)
        .groupBy("record_id")
        .agg(F.min("own"))
    )
    resolved_df = lookup(
        records_df, responses_df.toDF("original_id", "original"), "original_id", "left"
    )
    payload = when(col("record_type") == REVISIT, col("original")).otherwise(col("own"))
    return resolved_df.select(
        "own.page_id",
        payload["payload_bytes"].alias("payload_bytes"),
        payload["payload_digest"].alias("payload_digest"),
        "record_type",
        col("original.page_id").alias("refers_to"),
        "url",
        "problem",
    )


def _with_revisit_references(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Convert pages to records, setting `refers_to` on each revisit to the ID of the original response."""
    payload = coalesce("html", lit("")).cast("binary")
    url = regexp_replace(
        regexp_replace(coalesce("url", lit("about:blank")), "\r", "%0D"), "\n", "%0A"
    )
    hashed_df = pages.select(
        "page_id",
        url.alias("url"),
        payload.alias("payload"),
        sha2(payload, 256).alias("digest"),
    )
    record_hash = md5(concat_ws(" ", "digest", "page_id", "url"))
    record_id = regexp_replace(
        record_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
    records_df = hashed_df.withColumn("record_id", record_id)

    eligible_df = records_df.where(
        (octet_length("payload") >= min_revisit_bytes) & isnotnull("page_id")
    )
    digests_df = eligible_df.groupBy("digest").agg(
        F.min(struct("page_id", "record_id")).alias("first"), count("*")
    )
    originals_df = materialize(
        digests_df.toDF("digest", "first", "n").where("n > 1").drop("n"), "originals"
    )
    joined_df = sparse_lookup(records_df, originals_df, ["digest"], "left")
    return joined_df.withColumn(
        "refers_to", when(col("page_id") > col("first.page_id"), col("first.record_id"))
    )


def _format_record_headers(captured_at: datetime) -> Column:
    """Format the WARC and HTTP headers, omitting null fields."""
    is_revisit = isnotnull("refers_to")
    payload_bytes = octet_length("payload")
    http_headers = format_string(_HTTP_HEADER_TEMPLATE, payload_bytes)
    fields = {
        "WARC-Type": when(is_revisit, REVISIT).otherwise(RESPONSE),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": lit(captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")),
        "WARC-Target-URI": col("url"),
        "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
        "WARC-Refers-To": col("refers_to"),
        "WARC-Profile": when(is_revisit, _IDENTICAL_PAYLOAD_PROFILE),
        _PAGE_ID_HEADER: col("page_id"),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": octet_length(http_headers).cast("long")
        + when(is_revisit, 0).otherwise(payload_bytes),
    }
    lines = [
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    ]
    return concat_ws("\r\n", lit("WARC/1.1"), *lines, lit(""), http_headers)


def _resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI, which is not percent-encoded, to an Arrow file system and path."""
    scheme, _, rest = uri.partition(":")
    authority, _, path = (
        rest[2:].partition("/") if rest.startswith("//") else ("", "", rest[1:])
    )
    fs, root = FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
    )
    return fs, f"{root.rstrip('/')}/{path}"


def _write_file(
    batches: Iterator[pa.RecordBatch], folder: str, compression_level: int
) -> int:
    records = (
        record
        for batch in batches
        for record in zip(batch["head"], batch["body"], strict=True)
    )
    record, records_written = next(records, None), 0
    if record is None:
        return 0
    task_context, (fs, root) = TaskContext.get(), _resolve_file_system(folder)
    temp_path = f"{root}/_attempt-{task_context.taskAttemptId()}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        while record is not None:
            compressor = zlib.compressobj(compression_level, wbits=_GZIP_WBITS)
            for part in (memoryview(value.as_buffer()) for value in record):
                for start in range(0, len(part), _BUFFER_BYTES):
                    stream.write(
                        compressor.compress(part[start : start + _BUFFER_BYTES])
                    )
            stream.write(compressor.compress(_RECORD_END) + compressor.flush())
            record, records_written = next(records, None), records_written + 1
    fs.move(temp_path, f"{root}/part-{task_context.partitionId():05d}.warc.gz")
    return records_written


def _read_file_chunks(uri: str, chunk_bytes: int) -> Iterator[dict]:
    fs, path = _resolve_file_system(uri)
    with io.BufferedReader(
        fs.open_input_stream(path, compression=None), _BUFFER_BYTES
    ) as reader:
        stream = (
            gzip.GzipFile(fileobj=reader, mode="rb")
            if reader.peek(2).startswith(_GZIP_MAGIC)
            else reader
        )
        yield from ({"path": uri, **row} for row in stream_chunks(stream, chunk_bytes))


def stream_chunks(stream: BinaryIO, chunk_bytes: int = CHUNK_BYTES) -> Iterator[dict]:
    """Yield chunk rows, as described in `read_chunks`, from one uncompressed stream."""
    try:
        while line := stream.readline(_MAX_HEADER_BYTES):
            if line.startswith(b"WARC/"):
                yield from _read_record_chunks(stream, chunk_bytes)
            elif line.strip():
                raise ValueError(f"a record begins with {line[:20]!r}")
    except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
        yield {"is_last": True, "problem": f"unreadable from here on: {error}"}


def _read_record_chunks(stream: BinaryIO, chunk_bytes: int) -> Iterator[dict]:
    headers, _ = _read_headers(stream, _MAX_HEADER_BYTES)
    expected_bytes = int(headers.get("content-length", -1))
    if expected_bytes < 0:
        raise ValueError("a record has no length")
    if headers.get("content-type", "").startswith("application/http"):
        expected_bytes -= _read_headers(stream, min(expected_bytes, _MAX_HEADER_BYTES))[
            1
        ]

    record = {
        "record_id": headers.get("warc-record-id"),
        "record_type": headers.get("warc-type"),
    }
    algorithm, _, expected_digest = (
        headers.get("warc-payload-digest", "").lower().partition(":")
    )
    should_verify = record["record_type"] != REVISIT and algorithm in (
        "md5",
        "sha1",
        "sha256",
        "sha512",
    )
    hashers = {
        name: hashlib.new(name)
        for name in {"sha256", algorithm if should_verify else "sha256"}
    }

    chunk_no = bytes_read = 0
    while True:
        read_size = min(expected_bytes - bytes_read, chunk_bytes)
        data = stream.read(read_size)
        bytes_read += len(data)
        for hasher in hashers.values():
            hasher.update(data)
        row = {**record, "chunk_no": chunk_no, "data": data, "bytes_so_far": bytes_read}
        row |= {
            "sha256_so_far": hashers["sha256"].hexdigest(),
            "is_last": bytes_read == expected_bytes or len(data) < read_size,
        }
        if row["is_last"]:
            break
        yield row
        chunk_no += 1

    problem = None
    if bytes_read < expected_bytes:
        problem = "cut short"
    elif should_verify and expected_digest.rstrip("=") not in _digest_encodings(
        hashers[algorithm].digest()
    ):
        problem = "wrong digest"
    yield {**row, "headers": list(headers.items()), "problem": problem}


def _read_headers(stream: BinaryIO, max_bytes: int) -> tuple[dict[str, str], int]:
    """Parse headers up to the next blank line or `max_bytes`, and return them with the number of bytes read."""
    headers, name, bytes_read = {}, "", 0
    while line := stream.readline(max_bytes - bytes_read):
        bytes_read += len(line)
        if line in (b"\r\n", b"\n"):
            break
        text = line.decode(errors="replace")
        if name and text[0] in " \t":
            headers[name] += " " + text.strip(" \t\r\n")
        else:
            name, _, value = text.partition(":")
            name = name.lower()
            headers[name] = value.strip(" \t\r\n")
    return headers, bytes_read


def _digest_encodings(digest: bytes) -> tuple[str, str]:
    return digest.hex(), base64.b32encode(digest).decode().rstrip("=").lower()


def _to_record_batches(rows: Iterator[dict]) -> Iterator[pa.RecordBatch]:
    batch, buffered_bytes = [], 0
    for row in rows:
        batch.append(row)
        buffered_bytes += len(row.get("data", b""))
        if buffered_bytes >= _BATCH_BYTES or len(batch) >= _BATCH_ROWS:
            yield pa.RecordBatch.from_pylist(batch, CHUNK_SCHEMA)
            batch, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(batch, CHUNK_SCHEMA)
