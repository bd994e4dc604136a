import base64
import gzip
import hashlib
import io
import tracemalloc
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import lit, substring_index

from tests.comparing import assert_tables_equal, to_normalized_rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    prose,
    run_reference_sql,
    table,
    write_corpus,
)
from wardlake.llm import warc
from wardlake.llm.queries import archived_pages
from wardlake.llm.warc import (
    build_page_index,
    read_chunks,
    stream_chunks,
    write_archives,
)


def make_warc_record(
    payload: bytes, *headers: bytes, length: int | None = None
) -> bytes:
    """Build a synthetic WARC record as a third-party tool might write it."""
    lines = [
        b"WARC/1.0",
        b"warc-type: resource",
        *headers,
        b"Content-Length: %d" % (length or len(payload)),
    ]
    return b"\r\n".join([*lines, b"", payload, b"", b""])


@pytest.mark.parametrize("corpus", ["sample", "odd", "empty"])
def test_archives_match_reference_sql(spark, request, sample, tmp_path, corpus):
    payloads = [
        *EDGE_CASE_TEXTS,
        "a" * 99,
        "é" * 50,
        make_warc_record(b"inner" * 30).decode(),
        prose(1, 50_000),
    ] * 3
    edge_case_pages = [
        (-i, [None, "http://a.test/\r\nContent-Length: 1"][i % 2], html)
        for i, html in enumerate(payloads)
    ]
    if corpus == "odd":
        request.getfixturevalue("as_if_large")
    folder = (
        sample
        if corpus == "sample"
        else write_corpus(tmp_path, pages=edge_case_pages if corpus == "odd" else [])
    )
    index_df = archived_pages(spark, folder, str(tmp_path / "100% archives"))
    assert_tables_equal(
        index_df.drop("url", "problem"), run_reference_sql("archived_payloads", folder)
    )
    assert index_df.filter("problem IS NOT NULL").isEmpty()


def test_chunks_cover_payload_and_include_running_digest(spark, tmp_path):
    payload = prose(1, 1000).encode()
    write_archives(
        table(spark, "pages", [(1, "http://a.test/", payload.decode())]), str(tmp_path)
    )
    chunks = (
        read_chunks(spark, str(tmp_path), chunk_bytes=1000)
        .orderBy("chunk_no")
        .collect()
    )
    assert [chunk.data for chunk in chunks] == [
        payload[start : start + 1000] for start in range(0, len(payload), 1000)
    ]
    assert [chunk.is_last for chunk in chunks] == [False] * (len(chunks) - 1) + [True]
    assert all(
        chunk.sha256_so_far == hashlib.sha256(payload[: chunk.bytes_so_far]).hexdigest()
        for chunk in chunks
    )
    (archive,) = tmp_path.iterdir()
    assert gzip.decompress(archive.read_bytes()).startswith(
        b"WARC/1.1\r\nWARC-Type: response\r\n"
    )
    with pytest.raises(FileExistsError):
        write_archives(table(spark, "pages", []), str(tmp_path))


def test_writes_one_record_per_row_including_duplicates_and_null_ids(spark, tmp_path):
    pages_df = table(
        spark, "pages", [(page_id, "u", "x" * 100) for page_id in (1, 1, 2, 2, None)]
    )
    assert (
        write_archives(
            pages_df.withColumns({"digest": lit(1), "refers_to": lit(2)}), str(tmp_path)
        )
        == 5
    )
    index_df = build_page_index(read_chunks(spark, str(tmp_path))).select(
        "page_id", "refers_to", "payload_bytes"
    )
    assert to_normalized_rows(index_df) == [
        (None, None, 100),
        (1, None, 100),
        (1, None, 100),
        (2, 1, 100),
        (2, 1, 100),
    ]


def test_task_retry_after_write_does_not_duplicate_records(
    spark, tmp_path, monkeypatch
):
    original_write_file = warc._write_file

    def write_then_fail_first_attempt(*args) -> int:
        record_count = original_write_file(*args)
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost on purpose")
        return record_count

    monkeypatch.setattr(warc, "_write_file", write_then_fail_first_attempt)
    write_archives(
        table(spark, "pages", [(page_id, "u", str(page_id)) for page_id in range(9)]),
        str(tmp_path),
    )
    assert read_chunks(spark, str(tmp_path)).count() == 9


def test_streams_large_record_with_bounded_memory():
    stream = gzip.GzipFile(
        fileobj=io.BytesIO(gzip.compress(make_warc_record(bytes(2**26)), 1))
    )
    tracemalloc.start()
    payload_bytes = max(chunk["bytes_so_far"] for chunk in stream_chunks(stream))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert payload_bytes == 2**26 and peak_bytes < 2**21


def test_reports_corruption_and_preserves_earlier_records(spark, tmp_path: Path):
    digest_header = b"WARC-Payload-Digest: sha1:" + base64.b32encode(
        hashlib.sha1(b"good").digest()
    )
    valid_record = make_warc_record(
        b"good", digest_header, b"Note: folded", b"  over two lines"
    )
    # Each file is intentionally corrupted after its first record.
    (tmp_path / "digest.warc").write_bytes(
        valid_record + make_warc_record(b"evil", digest_header)
    )
    (tmp_path / "short.warc").write_bytes(
        valid_record + make_warc_record(b"half", length=500)
    )
    (tmp_path / "garbage.warc").write_bytes(valid_record + b"something else")
    (tmp_path / "member.warc.gz").write_bytes(
        gzip.compress(valid_record) + gzip.compress(valid_record)[:30]
    )
    chunks_df = read_chunks(spark, str(tmp_path))
    assert (
        to_normalized_rows(
            chunks_df.filter("problem IS NULL").select("data", "headers.note")
        )
        == [(b"good", "folded over two lines")] * 4
    )
    problems_df = chunks_df.filter("problem IS NOT NULL").select(
        substring_index("problem", ":", 1)
    )
    assert to_normalized_rows(problems_df) == [
        ("cut short",),
        *[("unreadable from here on",)] * 2,
        ("wrong digest",),
    ]
