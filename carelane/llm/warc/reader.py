"""Read WARC files in parallel byte ranges by verifying the chain of record boundaries.

A task that starts mid-file cannot distinguish a record from a false positive inside a payload,
such as a nested WARC file. It therefore only reports *candidates*: each offset that looks like a
record, with the offset of its *successor*. The real records are the candidates reachable from the
start of the file. Pointer jumping finds them in a logarithmic number of steps, on two levels: with
arrays within a range, and with joins across ranges. Payloads are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from carelane.llm.warc.files import ByteRange, resolve_filesystem
from carelane.llm.warc.records import (
    GZIP_MAGIC,
    Record,
    iter_content_chunks,
    gzip_candidates,
    parse_records,
    plain_candidates,
)
from carelane.session import materialize

RANGE_BYTES = 8 << 20

_RANGES_PER_TASK = 8
_BATCH_BYTES = 8 << 20
_CANDIDATES_SCHEMA = pa.schema(
    {"path": pa.string(), "start": pa.int64()}
    | dict.fromkeys(("offsets", "successors", "exits"), pa.list_(pa.int64()))
)
_RECORDS_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "header": pa.string(),
        "http_header": pa.string(),
        "payload": pa.binary(),
    }
)

# Header fields that are extracted into their own columns.
_HEADER_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "target_uri": "WARC-Target-URI",
    "date": "WARC-Date",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
}


def read_warc(
    spark: SparkSession, folder: str, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files in a folder, one row per record.

    The columns are ``path``, ``offset`` and ``length`` (of the gzip member, in a compressed file),
    the full ``header``, ``http_header``, ``payload``, and the main header fields, null if absent.
    Empty files and folders produce no rows. A corrupt or truncated archive fails the job with its
    path and offset, rather than silently dropping records.

    A task buffers one range and a few megabytes of records, or one record if that is larger. A file
    that was compressed as a single gzip member is not splittable and is streamed by one task.
    """
    listing = spark.read.format("binaryFile").load(
        folder, pathGlobFilter="*.{warc,warc.gz}"
    )
    files = materialize(
        listing.selectExpr("path", "length as size").where("size > 0"), "archives"
    )
    num_ranges = F.ceil(F.col("size") / range_bytes)
    total_ranges, max_ranges = files.agg(
        F.zeroifnull(F.sum(num_ranges)), F.zeroifnull(F.max(num_ranges))
    ).first()
    num_partitions = max(
        1,
        total_ranges // _RANGES_PER_TASK,
        min(total_ranges, spark.sparkContext.defaultParallelism),
    )

    candidates = materialize(
        files.selectExpr(
            "*", f"explode(sequence(0, size - 1, {range_bytes}L)) as start"
        )
        .selectExpr("path", "start", f"least(start + {range_bytes}, size) as stop")
        .repartition(num_partitions)
        .mapInArrow(_find_candidates, from_arrow_schema(_CANDIDATES_SCHEMA)),
        "candidates",
    )
    return (
        _find_entry_offsets(
            files, candidates, rounds=max(max_ranges - 1, 0).bit_length()
        )
        .withColumn("start", F.expr(f"entry - entry % {range_bytes}"))
        .join(candidates, ["path", "start"])
        .repartition(num_partitions)
        .mapInArrow(_read_records, from_arrow_schema(_RECORDS_SCHEMA))
        .withColumns(
            {name: header_field(field) for name, field in _HEADER_FIELDS.items()}
        )
    )


def header_field(name: str) -> Column:
    """Extract a field from the ``header`` column; null if it is absent or empty."""
    return F.nullif(
        F.regexp_extract("header", rf"(?i)\n\Q{name}\E:[ \t]*([^\r]*)", 1), F.lit("")
    )


def _find_entry_offsets(
    files: DataFrame, candidates: DataFrame, rounds: int
) -> DataFrame:
    """Find the offset of the first record in each range, as ``path, size, entry``.

    After n rounds, the first 2^n entries of a file are known and each jump spans 2^n entries.
    """
    edges = candidates.selectExpr(
        "path", "inline(arrays_zip(offsets, exits)) as (entry, target)"
    )
    reached = files.selectExpr("path", "size", "0L as entry")
    possible_entries = reached.drop("size").union(edges.drop("entry")).distinct()
    jumps = edges.where("target >= 0").join(possible_entries, ["path", "entry"], "semi")
    for _ in range(rounds):
        jumps = materialize(jumps.toDF("path", "entry", "target"), "jumps")
        newly_reached = reached.join(jumps, ["path", "entry"]).where("target < size")
        reached = materialize(
            reached.union(newly_reached.select("path", "size", "target")), "entries"
        )
        next_jumps = jumps.toDF("path", "target", "beyond")
        jumps = jumps.join(next_jumps, ["path", "target"]).select(
            "path", "entry", "beyond"
        )
    return reached


def _find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Scan each range for candidates; ``exits`` holds where each chain leaves the range, or -1."""
    for split in (row for batch in batches for row in batch.to_pylist()):
        (filesystem, path), start, stop = (
            resolve_filesystem(split["path"]),
            split["start"],
            split["stop"],
        )
        with filesystem.open_input_file(path) as file:
            scan = gzip_candidates if _is_compressed(file) else plain_candidates
            candidates = np.array(
                [*scan(ByteRange(file, start, stop))], np.int64
            ).reshape(-1, 2)
        offsets, successors = start + candidates.T
        *_, chain_ends = _iter_jump_tables(offsets, successors)
        exits = np.where(successors[chain_ends] >= stop, successors[chain_ends], -1)
        row = (
            split["path"],
            start,
            offsets.tolist(),
            successors.tolist(),
            exits.tolist(),
        )
        yield pa.record_batch([[value] for value in row], _CANDIDATES_SCHEMA)


def _read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read each range's records, batching by uncompressed size to keep batches small."""
    splits = (split for batch in batches for split in batch.to_pylist())
    rows, buffered_bytes = [], 0
    for location, record in (
        item for split in splits for item in _reachable_records(split)
    ):
        rows.append((*location, *record))
        buffered_bytes += len(record.header) + len(record.payload)
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_struct_array(
                pa.array(rows, pa.struct(_RECORDS_SCHEMA))
            )
            rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(_RECORDS_SCHEMA)))


def _reachable_records(split: dict) -> Iterator[tuple[tuple[str, int, int], Record]]:
    """Yield ``(path, offset, length), record`` for each record reachable from a range's entry."""
    (filesystem, path), start, spans = (
        resolve_filesystem(split["path"]),
        split["entry"],
        _traverse_chain(split),
    )
    with filesystem.open_input_file(path) as file:
        byte_range = ByteRange(file, start, spans[-1][0])
        is_compressed = _is_compressed(file)
        for offset, successor in spans:
            location = split["path"], offset, successor - offset
            chunks = iter_content_chunks(
                byte_range, offset - start, successor - start, is_compressed
            )
            try:
                yield from ((location, record) for record in parse_records(chunks))
            except ValueError as error:
                raise ValueError(
                    f"{split['path']} is damaged at {offset}: {error}"
                ) from None


def _traverse_chain(split: dict) -> list[tuple[int, int]]:
    """Return ``(offset, successor)`` for each candidate from a range's entry to its exit."""
    offsets, successors = np.array([split["offsets"], split["successors"]], np.int64)
    is_reachable = offsets == split["entry"]
    for jumps in _iter_jump_tables(offsets, successors):
        is_reachable[jumps[is_reachable]] = True
    if not (np.array(split["exits"])[is_reachable] >= 0).any():
        corrupt_offset = successors[is_reachable].max(initial=split["entry"])
        raise ValueError(
            f"{split['path']} is damaged at {corrupt_offset}: no record starts there"
        )
    return list(zip(offsets[is_reachable].tolist(), successors[is_reachable].tolist()))


def _iter_jump_tables(
    offsets: np.ndarray, successors: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the indices 1, 2, 4, ... steps after each candidate, clamped to the end of its chain."""
    next_indices = np.searchsorted(offsets, successors).clip(max=len(offsets) - 1)
    jumps = np.where(
        offsets[next_indices] == successors, next_indices, np.arange(len(offsets))
    )
    for _ in range(len(offsets).bit_length() + 1):
        yield jumps
        jumps = jumps[jumps]


def _is_compressed(file: pa.NativeFile) -> bool:
    return file.read_at(len(GZIP_MAGIC), 0) == GZIP_MAGIC
