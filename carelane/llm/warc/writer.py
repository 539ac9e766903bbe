"""Write pages to WARC files with payload deduplication."""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelane.llm.columns import ColumnOrName
from carelane.llm.warc.files import resolve_filesystem
from carelane.llm.warc.records import GZIP_WINDOW
from carelane.operators.hot_keys import salted_left_join
from carelane.operators.ranking import first_per_key
from carelane.session import materialize

PAGE_ID_FIELD = "Page-ID"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)
_GZIP_LEVEL = 1

# The base32 alphabets used by Spark's ``conv`` and by RFC 4648.
_SPARK_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_STANDARD_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def write_warc(
    pages: DataFrame,
    folder: str,
    *,
    page_id: ColumnOrName = "page_id",
    url: ColumnOrName = "url",
    html: ColumnOrName = "html",
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    compress: bool = True,
) -> DataFrame:
    """Write one record per page to a new or empty folder; return a ``path, records`` manifest.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the minimum
    id becomes the ``response`` and the others become ``revisit`` records. Null ids sort last, and
    ties are broken by URL. Duplicate rows each get a record. A null payload is written as empty and
    a null URL as ``about:blank``. Line breaks, tabs and spaces in a URL are percent-encoded. Other
    columns are ignored.

    With ``compress``, each record is a separate gzip member. Each task writes to a hidden temporary
    file and renames it on completion, so retries leave no partial or duplicate archives.
    """
    filesystem, path = resolve_filesystem(folder)
    if filesystem.get_file_info(fs.FileSelector(path, allow_not_found=True)):
        raise FileExistsError(f"{folder} is not empty")
    filesystem.create_dir(path)

    normalized = (
        pages.select(
            page_id, _target_uri(url), F.coalesce(html, F.lit("")).cast("binary")
        )
        .toDF("page_id", "uri", "payload")
        .withColumns({"digest": F.sha1("payload"), "size": F.length("payload")})
    )
    is_small = F.col("size") < min_revisit_bytes
    # Deduplicate on SHA-256: SHA-1, the conventional WARC digest, is open to collision attacks.
    dedup_candidates = normalized.filter(~is_small).withColumn(
        "key", F.sha2("payload", 256)
    )
    responses = first_per_key(dedup_candidates, ["key"], ["page_id", "uri"])
    if min_revisit_bytes:
        small_pages = normalized.filter(is_small).withColumn(
            "key", F.expr("sha2(uuid(), 256)")
        )
        responses = responses.unionByName(small_pages)
    date = F.lit(
        f"{(captured_at or datetime.now()).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    )
    revisit_fields = {
        "WARC-Profile": F.lit(_REVISIT_PROFILE),
        "WARC-Refers-To": _record_id("original_key"),
        "WARC-Refers-To-Target-URI": F.col("original.uri"),
        "WARC-Refers-To-Date": date,
    }
    records = _serialize_records(responses, "response", date, {}).union(
        _serialize_records(
            _find_revisits(dedup_candidates), "revisit", date, revisit_fields
        )
    )
    # A relative path would resolve to a different folder on each executor.
    output_folder = path if isinstance(filesystem, fs.LocalFileSystem) else folder
    write_partition = partial(_write_file, folder=output_folder, compress=compress)
    return materialize(
        records.mapInArrow(write_partition, "path string, records long"), "manifest"
    )


def base32(sha1: ColumnOrName) -> Column:
    """Convert a hex SHA-1 to uppercase RFC 4648 base32, the conventional WARC digest encoding."""
    groups = (
        F.conv(F.substring(sha1, start, 10), 16, 32) for start in range(1, 40, 10)
    )
    digits = F.concat(*(F.lpad(group, 8, "0") for group in groups))
    return F.translate(digits, _SPARK_DIGITS, _STANDARD_DIGITS)


def _find_revisits(dedup_candidates: DataFrame) -> DataFrame:
    """Return all pages except the ``original`` of each payload, without shuffling payloads."""
    with_row_ids = dedup_candidates.drop("payload").withColumn(
        "row", F.monotonically_increasing_id()
    )
    pages = materialize(with_row_ids, "pages")
    originals = pages.groupBy("key").agg(
        F.expr("min(struct(page_id is null, page_id, uri, row)) as original"),
        F.expr("count(*) as copies"),
    )
    return (
        salted_left_join(pages, originals.filter("copies > 1"), "key", "row")
        .filter("row != original.row")
        .withColumnRenamed("key", "original_key")
        .withColumns(
            {"key": F.expr("sha2(original_key || row, 256)"), "payload": F.lit(b"")}
        )
    )


def _serialize_records(
    pages: DataFrame, record_type: str, date: Column, extra_fields: dict[str, Column]
) -> DataFrame:
    """Serialize each page to a binary ``record`` column, omitting null header fields."""
    blank_line = F.lit("\r\n\r\n")
    http_header = F.concat(
        F.lit(_HTTP_HEADER), F.col("size").cast("string"), blank_line
    )
    fields = {
        "WARC-Type": F.lit(record_type),
        "WARC-Record-ID": _record_id("key"),
        "WARC-Date": date,
        "WARC-Target-URI": F.col("uri"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), base32("digest")),
        **extra_fields,
        PAGE_ID_FIELD: F.url_encode(F.col("page_id").cast("string")),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": (F.length(http_header) + F.length("payload")).cast("string"),
    }
    lines = (F.concat(F.lit(f"{name}: "), value) for name, value in fields.items())
    headers = F.concat(
        F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines), blank_line, http_header
    )
    record = F.concat(headers.cast("binary"), "payload", blank_line.cast("binary"))
    return pages.select(record.alias("record"))


def _target_uri(url: ColumnOrName) -> Column:
    uri = F.coalesce(url, F.lit("about:blank"))
    for character in "\r\n\t ":
        uri = F.replace(uri, F.lit(character), F.lit(f"%{ord(character):02X}"))
    return uri


def _record_id(key_column: str) -> Column:
    """Format a hex digest as a UUID URN, using version 8 because the hash is custom."""
    pattern = "^(.{8})(.{4})(.{3})(.{3})(.{12}).*"
    return F.regexp_replace(key_column, pattern, "<urn:uuid:$1-$2-8$3-8$4-$5>")


def _write_file(
    batches: Iterator[pa.RecordBatch], folder: str, compress: bool
) -> Iterator[pa.RecordBatch]:
    records = (value.as_py() for batch in batches for value in batch["record"])
    if (first_record := next(records, None)) is None:
        return
    filesystem, path = resolve_filesystem(folder)
    filename = f"part-{TaskContext.get().partitionId():05}.warc" + ".gz" * compress
    temp_path = f"{path}/.{uuid.uuid4().hex}.draft"
    num_records = 0
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as file:
        for record in chain([first_record], records):
            file.write(
                zlib.compress(record, _GZIP_LEVEL, GZIP_WINDOW) if compress else record
            )
            num_records += 1
    filesystem.move(temp_path, f"{path}/{filename}")
    yield pa.record_batch(
        {"path": [f"{folder.rstrip('/')}/{filename}"], "records": [num_records]}
    )
