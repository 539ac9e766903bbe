"""Parse CSV files, given as rows of ``path, feed, extracted_at, content``, into records.

Spark's CSV reader matches columns by position, but column order varies between these files. They
are therefore split with regular expressions inside the JVM: the header is resolved once per file,
and each record's fields are then selected by index.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelane.functions.rules import Expression, to_column, only_if
from carelane.functions.text import marker_to_null
from carelane.functions.times import parse_time
from carelane.operators.reshape import repartition_across_cores
from carelane.sources.layouts import LAYOUTS, Layout
from carelane.sources.schemas import STAGING

FILE_ORDER = ("path", "record_no")

# Files over this size are parsed in chunks of this many records.
_LARGE_FILE_BYTES = 1 << 20
_RECORDS_PER_CHUNK = 2_000

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields. A quote
# opens a quoted field only at the start of a field.
_QUOTED_PATTERN = r'"(?:[^"]++|"")*+"'
_LINE_PATTERN = (
    rf'(?:\A\uFEFF)?+((?:[^"\r\n]++|(?<![^,\r\n\uFEFF]){_QUOTED_PATTERN}|")++)'
)
_FIELD_PATTERN = rf"((?:{_QUOTED_PATTERN})?+[^,]*+),"


def value_for_feed(
    feeds: Iterable[str], get_value: Callable[[Layout], Column]
) -> Column:
    """Evaluate ``get_value`` for the layout of each row's ``feed``; null if not in ``feeds``."""
    return F.coalesce(
        *(only_if(f"feed = '{feed}'", get_value(LAYOUTS[feed])) for feed in feeds)
    )


def column_names_for_feed(
    feeds: Iterable[str], get_names: Callable[[Layout], Sequence[str]]
) -> Column:
    """Return an array of the column names for each row's ``feed``."""
    entries = (
        f"'{feed}', array({', '.join(map(repr, get_names(LAYOUTS[feed])))})"
        for feed in feeds
    )
    return F.expr(f"map({', '.join(entries)})[feed]")


def is_feed_file(feeds: Iterable[str]) -> Column:
    """Check that a file's feed is in ``feeds`` and its path matches that feed's file pattern."""
    clauses = (
        f"feed = '{feed}' and path rlike r'{LAYOUTS[feed].file_pattern}'"
        for feed in feeds
    )
    return F.expr(" or ".join(clauses))


def filter_feed_files(files: DataFrame, feeds: Iterable[str]) -> DataFrame:
    """Keep the files that belong to ``feeds``, excluding unrelated files in the same folders."""
    return files.filter(is_feed_file(feeds))


def with_header(files: DataFrame, feeds: Iterable[str]) -> DataFrame:
    """Add ``header``, an array of each file's staging column names in file order."""
    first_line = F.regexp_extract(F.col("content").cast("string"), _LINE_PATTERN, 1)
    raw_header = F.when(first_line == "", F.array()).otherwise(split_line(first_line))
    unquoted = F.transform(raw_header, _unquote)
    return files.withColumn("header", unquoted).withColumn(
        "header",
        value_for_feed(feeds, lambda layout: layout.staging_names(to_column("header"))),
    )


def content_lines() -> Column:
    """Split a file's ``content`` into its header and records, skipping empty lines."""
    return F.regexp_extract_all(
        F.col("content").cast("string"), F.lit(_LINE_PATTERN), 1
    )


def record_count(file_lines: Expression) -> Column:
    """Count the records in a file's `content_lines`, excluding the header."""
    return F.greatest(F.size(to_column(file_lines)) - 1, F.lit(0))


def split_line(line: Column) -> Column:
    """Split a line into fields, preserving quotes."""
    regex_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_FIELD_PATTERN), 1
    )
    return F.when(line.contains('"'), regex_fields).otherwise(F.split(line, ","))


def field_index(name: str | Column) -> Column:
    """Return a column's zero-based index in ``header``, or -1 if it is missing."""
    return (F.array_position("header", name) - 1).cast("int")


def field_text(fields: Expression, index: Expression) -> Column:
    """Return the unquoted field at ``index``, or null if the index is out of range."""
    return _unquote(F.get(to_column(fields), to_column(index)))


def field_indexes(names: Sequence[str]) -> Column:
    """Return an array with the `field_index` of each name."""
    indexes = ", ".join(f"int(array_position(header, '{name}')) - 1" for name in names)
    return F.expr(f"array({indexes})")


def prepare_files(files: DataFrame, feeds: Iterable[str]) -> DataFrame:
    """Repartition the files across all cores and add their ``header``.

    Large files are first split into numbered chunks that each repeat the header line, so that one
    centre's large extract does not skew the parsing work onto a single task.
    """
    passthrough = [name for name in files.columns if name != "content"]
    chunks_sql = f"""
        if(size(lines) > 1,
            transform(sequence(2, size(lines), {_RECORDS_PER_CHUNK}),
                start -> concat_ws('\\n', lines[0], slice(lines, start, {_RECORDS_PER_CHUNK}))),
            array(string(content)))"""
    chunks = files.withColumn(
        "lines", only_if(f"length(content) > {_LARGE_FILE_BYTES}", content_lines())
    ).select(*passthrough, F.posexplode(F.expr(chunks_sql)).alias("piece", "content"))
    return with_header(repartition_across_cores(chunks, "path", "piece"), feeds)


def extract_fields(files: DataFrame, clean: Callable[[Column], Column]) -> DataFrame:
    """Explode `prepare_files` output into records with a one-based ``record_no`` and ``values``.

    ``values`` holds the unquoted and cleaned fields at each file's ``indexes``.
    """
    passthrough = [
        name for name in files.columns if name not in ("content", "piece", "indexes")
    ]
    record_no = F.expr(f"bigint(piece) * {_RECORDS_PER_CHUNK} + place as record_no")
    raw_values = F.transform("indexes", lambda index: field_text("fields", index))
    # The generator blocks predicate pushdown, so a downstream filter cannot trigger a second parse.
    values = F.explode(F.array(F.transform(raw_values, clean)))
    return (
        files.select(
            *passthrough,
            "piece",
            "indexes",
            F.posexplode(content_lines()).alias("place", "line"),
        )
        .filter("place > 0")
        .withColumn("fields", split_line(to_column("line")))
        .select(*passthrough, record_no, values.alias("values"))
    )


def read_records(files: DataFrame, feed: str) -> DataFrame:
    """Parse one feed's files into records that follow its staging schema.

    Unknown columns are ignored. Missing columns, null markers and unparseable timestamps or numbers
    become null. Each record keeps its file's metadata columns, ``header`` and ``record_no``.
    """
    layout = LAYOUTS[feed]
    indexed = prepare_files(files, [feed]).withColumn(
        "indexes", field_indexes(layout.columns)
    )
    records = extract_fields(indexed, marker_to_null)

    def cast_field(index: int, name: str) -> Column:
        if name in layout.time_columns:
            return parse_time(f"values[{index}]", layout.times)
        return F.expr(
            f"try_cast(values[{index}] as {STAGING[feed][name].dataType.simpleString()})"
        )

    columns = {
        name: cast_field(index, name) for index, name in enumerate(layout.columns)
    }
    return records.withColumns(columns).drop("values")


def _unquote(field: Column) -> Column:
    stripped = F.regexp_replace(field, r'\A"|"\z', "")
    unescaped = F.replace(stripped, F.lit('""'), F.lit('"'))
    return F.coalesce(F.when(F.startswith(field, F.lit('"')), unescaped), field)
