"""Access to archive files from within tasks."""

from __future__ import annotations

import os
import re

import pyarrow as pa
from pyarrow import fs

_READ_AHEAD = 1 << 18


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style path to an Arrow filesystem and a path within it."""
    if "://" not in path or path.startswith("file:"):
        return fs.LocalFileSystem(), os.path.abspath(re.sub("^file:/*", "/", path))
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))


class ByteRange:
    """A buffered view of the ``size`` bytes of a file from ``start`` to ``stop``.

    Bytes past the range are read on demand, and only the most recent such read is cached.
    """

    def __init__(self, file: pa.NativeFile, start: int, stop: int):
        self.size = stop - start
        self._file, self._start = file, start
        self._own = self._read(0, self.size)
        self._ahead, self._ahead_at = b"", 0

    def between(self, begin: int, end: int) -> bytes:
        """Return the bytes in ``[begin, end)``, relative to ``start`` and truncated at EOF."""
        if end <= len(self._own):
            return self._own[begin:end]
        if begin < self._ahead_at or end > self._ahead_at + len(self._ahead):
            self._ahead, self._ahead_at = self._read(begin, end), begin
        return self._ahead[begin - self._ahead_at : end - self._ahead_at]

    def _read(self, begin: int, end: int) -> bytes:
        read_end = min(end + _READ_AHEAD, self._file.size() - self._start)
        return (
            self._file.read_at(read_end - begin, self._start + begin)
            if begin < read_end
            else b""
        )
