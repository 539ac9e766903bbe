"""Tests that WARC archives round-trip regardless of payload content or split boundaries.

All pages, embedded records and corrupt files in this module are synthetic test data.
"""

import gzip
import io
import random
import tracemalloc
from base64 import b32encode
from datetime import UTC, datetime
from hashlib import sha1

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from carelane.llm import plain_sql, queries
from carelane.llm.warc.files import ByteRange
from carelane.llm.warc.reader import read_warc
from carelane.llm.warc.records import gzip_candidates, plain_candidates
from carelane.llm.warc.writer import write_warc
from tests.helpers import assert_same_rows, values
from tests.llm.corpora import (
    run_sql,
    generate_text,
    table,
    with_extra_columns,
    write_corpus,
)


def record(payload: bytes, claimed_length: int | None = None) -> bytes:
    length = len(payload) if claimed_length is None else claimed_length
    header = b"WARC/1.0\r\nWARC-Type: resource\r\ncontent-length: %d\r\n\r\n" % length
    return header + payload + b"\r\n\r\n"


def read_records_sequentially(folder):
    """Yield each record's header fields and content block, reading every file sequentially."""
    for file in sorted(folder.iterdir()):
        content = file.read_bytes()
        stream = io.BytesIO(
            gzip.decompress(content) if file.suffix == ".gz" else content
        )
        while version := stream.readline():
            assert version == b"WARC/1.1\r\n"
            lines = iter(stream.readline, b"\r\n")
            fields = dict(
                line.decode().removesuffix("\r\n").split(": ", 1) for line in lines
            )
            yield fields, stream.read(int(fields["Content-Length"]))
            assert stream.read(4) == b"\r\n\r\n"


EDGE_CASE_PAGES = [
    (5, "http://example.org/a", "<p>é 😀</p>"),
    (3, "http://example.org/b c\r\nContent-Length: 0", "<p>é 😀</p>"),
    (3, "http://example.org/b c\r\nContent-Length: 0", "<p>é 😀</p>"),
    (None, None, "<p>é 😀</p>"),
    (8, "", None),
    (7, "http://example.org/" + "long/" * 30_000, ""),
    (None, "http://example.org/lone", "\r\n\r\n"),
    (-1, "http://example.org/nested", (record(b"inner") * 3).decode()),
    (9, "http://example.org/big", generate_text(1, 300_000)),
]


@pytest.mark.parametrize("compressed", [False, True])
@pytest.mark.parametrize("range_bytes", [97, 1 << 20])
def test_ignores_records_embedded_in_payloads(spark, tmp_path, compressed, range_bytes):
    payloads = [
        b"",
        record(b"a") + record(record(b"deeper")),
        gzip.compress(record(b"zipped")) * 2,
        record(b"ends just where its host does")[:-4],
        record(b"overshoots", claimed_length=300),
        b"WARC/1.1\r\n" * 40 + b"\x1f\x8b\x08",
        b"last",
    ]
    # At compression level 0, a gzip member stores its payload verbatim, including nested members.
    serialized = [
        gzip.compress(record(p), 0) if compressed else record(p) for p in payloads
    ]
    (tmp_path / ("a b.warc.gz" if compressed else "a b.warc")).write_bytes(
        b"".join(serialized)
    )
    (tmp_path / "empty.warc").touch()
    (tmp_path / "notes.txt").write_bytes(record(b"stray"))
    result = read_warc(spark, str(tmp_path), range_bytes).select(
        "offset", "length", "payload"
    )
    offsets = [sum(map(len, serialized[:i])) for i in range(len(serialized))]
    assert sorted(result.collect()) == list(
        zip(offsets, map(len, serialized), payloads)
    )


@pytest.mark.parametrize("compressed", [False, True])
def test_handles_split_boundary_at_any_byte(spark, tmp_path, compressed):
    payloads = [b"one", b"", b"three"]
    serialized = [
        gzip.compress(record(p)) if compressed else record(p) for p in payloads
    ]
    (tmp_path / "cut.warc").write_bytes(b"".join(serialized))
    result = read_warc(spark, str(tmp_path), range_bytes=1)
    assert [row.payload for row in result.orderBy("offset").collect()] == payloads


@pytest.mark.parametrize("scan", [plain_candidates, gzip_candidates])
def test_range_scan_uses_bounded_memory_for_large_records(scan):
    large_record = record(random.Random(0).randbytes(16 << 20).replace(b"\r", b" "))
    serialized = (
        gzip.compress(large_record, 0) if scan is gzip_candidates else large_record
    )
    file = pa.BufferReader(serialized)
    tracemalloc.start()
    candidates = [[*scan(ByteRange(file, start, start + 1000))] for start in (0, 1000)]
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert candidates == [[(0, len(serialized))], []]
    assert peak_bytes < 4 << 20


def test_reads_archive_compressed_as_single_gzip_member(spark, tmp_path):
    payloads = [b"%d " % number * 100_000 for number in range(100, 160)]
    (tmp_path / "whole.warc.gz").write_bytes(
        gzip.compress(b"".join(map(record, payloads)), 1)
    )
    result = read_warc(spark, str(tmp_path), 50_000).selectExpr(
        "offset", "sha1(payload) as digest"
    )
    assert sorted(result.collect()) == sorted(
        (0, sha1(p).hexdigest()) for p in payloads
    )


@pytest.mark.parametrize(
    "content",
    [
        record(b"one") + b"junk" + record(b"two"),
        record(b"one") + record(b"cut off")[:-6],
        gzip.compress(record(b"one")) + gzip.compress(record(b"cut off"))[:-3],
        b"no archive",
    ],
    ids=["gap", "cut off", "cut-off member", "no archive"],
)
def test_corrupt_archive_raises_error(spark, tmp_path, content):
    (tmp_path / "bad.warc").write_bytes(content)
    with pytest.raises(PythonException, match=r"bad.warc is damaged at \d+"):
        read_warc(spark, str(tmp_path), range_bytes=80).collect()


@pytest.mark.parametrize("compress", [False, True])
def test_written_records_conform_to_warc_format(spark, tmp_path, compress):
    files = write_warc(
        with_extra_columns(
            spark.createDataFrame(table("pages", EDGE_CASE_PAGES)),
            "key payload size row uri",
        ),
        str(tmp_path),
        min_revisit_bytes=5,
        captured_at=datetime(2025, 6, 27, 6, tzinfo=UTC),
        compress=compress,
    )
    records = list(read_records_sequentially(tmp_path))
    by_id = {fields["WARC-Record-ID"]: (fields, block) for fields, block in records}
    assert len(by_id) == sum(values(files, "records")) == len(EDGE_CASE_PAGES)

    actual = []
    for fields, _ in records:
        original, block = by_id[fields.get("WARC-Refers-To", fields["WARC-Record-ID"])]
        payload = block.partition(b"\r\n\r\n")[2]
        assert (original["WARC-Type"], fields["WARC-Date"]) == (
            "response",
            "2025-06-27T06:00:00Z",
        )
        assert (
            fields["WARC-Payload-Digest"]
            == "sha1:" + b32encode(sha1(payload).digest()).decode()
        )
        actual.append((fields.get("Page-ID", "None"), payload.decode()))
    assert sorted(actual) == sorted(
        (str(page_id), html or "") for page_id, _, html in EDGE_CASE_PAGES
    )

    result = read_warc(spark, str(tmp_path), range_bytes=400_000)
    assert values(result, "record_id") == sorted(by_id)
    assert values(
        result.filter("record_type = 'revisit' and length(payload) = 0"), "target_uri"
    ) == [
        "about:blank",
        "http://example.org/a",
        "http://example.org/b%20c%0D%0AContent-Length:%200",
    ]


def test_write_rejects_non_empty_directory(spark, tmp_path):
    (tmp_path / "kept.warc").touch()
    with pytest.raises(FileExistsError):
        write_warc(spark.createDataFrame(table("pages", [])), str(tmp_path))


@pytest.mark.usefixtures("low_hot_limit")
def test_archive_round_trip_query_matches_plain_sql(
    spark, medium_dir, empty_dir, tmp_path
):
    duplicates = [
        (n, f"http://example.org/{n}", "Not found") for n in range(400, 99, -1)
    ]
    for folder in (
        medium_dir,
        write_corpus(tmp_path, pages=EDGE_CASE_PAGES + duplicates),
        empty_dir,
    ):
        expected = run_sql(folder, plain_sql.ARCHIVED_PAGES)
        assert_same_rows(queries.archive_round_trip(spark, folder), expected)
