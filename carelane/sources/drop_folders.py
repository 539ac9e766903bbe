"""Read drop folders as raw file tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from carelane.functions.times import TimeFormat, parse_time
from carelane.operators.reshape import union_by_name
from carelane.sources.filesystem import FileSystem
from carelane.sources.schemas import INPUTS

# Maps each raw file table to a LIKE pattern for the feeds it includes.
FOLDERS = {"extract_files": "%", "clinic_workbooks": "oncology_clinic"}

_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"
_TIMESTAMPED_NAME_PATTERN = r"\A.*(\d{4}-\d\d-\d\d)_(\d\d)(\d\d)(?!\d)[^/]*\z"


@dataclass(frozen=True)
class DropFolders:
    """Source folders for each feed: its entry in ``feeds``, or ``<root>/<feed>`` by default.

    A file's ``extracted_at`` is its modification time. With ``stamped_names``, a timestamp
    ``yyyy-MM-dd_HHmm`` in its name takes precedence, grouping files from several centres into one
    extract. Spark skips empty files and those whose names start with a dot or an underscore.
    """

    root: str | None = None
    feeds: Mapping[str, str] = field(default_factory=dict)
    stamped_names: bool = True

    def files(
        self, reader: DataFrameReader | DataStreamReader, table: str
    ) -> DataFrame:
        """Return one row per file, as a batch or stream; content is read only if a query uses it.

        For a folder configured in ``feeds``, each file's ``path`` is relative to that folder.
        """
        file_dfs = []
        for feed, folder in self.feeds.items():
            files = _load_binary_files(reader, folder)
            prefix = FileSystem(files.sparkSession, folder).qualified(folder)
            relative_path = F.substr("path", F.lit(len(prefix) + 2))
            file_dfs.append(
                files.withColumns({"path": relative_path, "feed": F.lit(feed)})
            )
        if self.root:
            parent_folder = F.regexp_extract("path", r"([^/]*)/[^/]*\z", 1)
            files = _load_binary_files(reader, self.root).withColumn(
                "feed", parent_folder
            )
            file_dfs.append(files.filter(~F.col("feed").isin(*self.feeds)))
        extracted_at = F.col("modified").cast("timestamp_ntz")
        if self.stamped_names:
            filename_time = parse_time(
                F.regexp_replace("path", _TIMESTAMPED_NAME_PATTERN, "$1 $2:$3"),
                TimeFormat.ISO,
            )
            extracted_at = F.coalesce(filename_time, extracted_at)
        all_files = union_by_name(file_dfs).withColumn("extracted_at", extracted_at)
        return all_files.filter(F.col("feed").like(FOLDERS[table])).select(
            *INPUTS[table].names
        )


def _load_binary_files(
    reader: DataFrameReader | DataStreamReader, folder: str
) -> DataFrame:
    # Spark pushes filters on ``_metadata`` down to the file listing, before opening any file.
    return reader.load(
        folder, "binaryFile", _FILE_SCHEMA, recursiveFileLookup=True
    ).selectExpr(
        "url_decode(replace(_metadata.file_path, '+', '%2B')) as path",
        "_metadata.file_modification_time as modified",
        "content",
    )
