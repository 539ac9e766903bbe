"""Column expressions for cleaning and matching identifiers and free text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from carelane.functions.rules import Expression, to_column

_WHITE_SPACE = r"\s\p{Z}\x1c-\x1f\x85"
_STRIP_PATTERN = rf"(?s)\A[{_WHITE_SPACE}]*+(.*[^{_WHITE_SPACE}])?"

# Missing-value markers that spreadsheets and reporting tools write to extracts.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def strip(text: Expression) -> Column:
    """Remove leading and trailing whitespace, including Unicode whitespace."""
    return F.regexp_extract(to_column(text), _STRIP_PATTERN, 1)


def blank_to_null(text: Expression) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return F.nullif(F.trim(to_column(text)), F.lit(""))


def marker_to_null(text: Expression) -> Column:
    """Replace values that exactly match a missing-value marker with null."""
    value = to_column(text)
    return F.when(~value.isin(*MISSING_MARKERS), value)


def clean_id(text: Expression) -> Column:
    """Strip an activity ID, returning null if the result is empty or the string ``None``."""
    stripped = strip(text)
    return F.when(~stripped.isin("", "None"), stripped)


def remove_id_spaces(text: Expression) -> Column:
    """Remove spaces from an ID, such as those typed between digit groups."""
    return F.replace(to_column(text), F.lit(" "))


def code_prefix(code: Expression, length: int = 3) -> Column:
    """Return the category prefix of a diagnosis code, upper-cased and with dots removed."""
    return F.left(F.replace(F.upper(to_column(code)), F.lit(".")), F.lit(length))


def hash_key(identifier: Expression, timestamp: Expression) -> Column:
    """Hash an ID and timestamp into a deterministic surrogate key; null if either is null."""
    return F.md5(F.concat(to_column(identifier), to_column(timestamp).cast("string")))
