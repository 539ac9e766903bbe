r"""Split texts into pre-tokens, the units within which byte-level BPE applies merges.

Boundaries are computed with vectorized operations over a batch and match the standard regex::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

from __future__ import annotations

import re
from collections.abc import Collection
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from carelane.llm.batches import get_bytes_and_offsets, split_at_offsets

# Contraction suffixes that form a single pre-token with the preceding apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

# Unicode's White_Space property.
_WHITE_SPACE = r"[\t-\r\x{85}\p{Z}]"

_OTHER, _LETTER, _NUMBER, _BLANK = range(4)


class PreTokens(NamedTuple):
    """Dictionary-encoded texts: the ``distinct`` pre-tokens and a ``sequence`` of their indices.

    Text ``i`` is ``sequence[bounds[i]:bounds[i + 1]]``.
    """

    distinct: pa.LargeBinaryArray
    sequence: np.ndarray
    bounds: np.ndarray


def pretokenize(texts: pa.Array, added_tokens: Collection[bytes]) -> PreTokens:
    """Split non-null texts into pre-tokens. Each occurrence of an added token is one pre-token."""
    data, offsets = get_bytes_and_offsets(texts)
    added_spans = _find_added_token_spans(added_tokens, data, offsets)
    hard_boundaries = np.zeros(len(data) + 1, bool)
    hard_boundaries[offsets] = True
    hard_boundaries[[offset for span in added_spans for offset in span]] = True
    is_start = _find_pretoken_starts(data, hard_boundaries)
    for start, stop in added_spans:
        is_start[start + 1 : stop] = False
    starts = np.flatnonzero(is_start)
    encoded = split_at_offsets(data, starts).dictionary_encode()
    return PreTokens(
        encoded.dictionary, encoded.indices.to_numpy(), np.searchsorted(starts, offsets)
    )


def _find_added_token_spans(
    added_tokens: Collection[bytes], data: np.ndarray, offsets: np.ndarray
) -> list[tuple[int, int]]:
    if not added_tokens:
        return []
    pattern = re.compile(
        b"|".join(map(re.escape, sorted(added_tokens, key=len, reverse=True)))
    )
    text_spans = pairwise(offsets.tolist())
    return [
        match.span()
        for span in text_spans
        for match in pattern.finditer(data.data, *span)
    ]


def _find_pretoken_starts(data: np.ndarray, hard_boundaries: np.ndarray) -> np.ndarray:
    """Return a mask of pre-token start offsets. No rule matches across ``hard_boundaries``."""
    char_classes = _classify_bytes(data)
    is_start = hard_boundaries.copy()
    is_start[1:-1] |= char_classes[1:] != char_classes[:-1]

    # Split off the last whitespace character before other text; a space attaches to that text.
    is_whitespace = char_classes == _BLANK
    run_ends = np.flatnonzero(
        is_whitespace[:-1] & ~is_whitespace[1:] & ~hard_boundaries[1:-1]
    )
    is_start[run_ends[data[run_ends] == ord(" ")] + 1] = False
    while (is_continuation := _is_continuation_byte(data[run_ends])).any():
        run_ends -= is_continuation
    is_start[run_ends] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_start[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, byte in enumerate(suffix, start=1):
            matches = matches[~hard_boundaries[matches + offset]]
            matches = matches[data[matches + offset] == byte]
        is_start[matches + 1] = False
        is_start[matches + 1 + len(suffix)] = True
    return is_start


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Return the class of the character that each byte belongs to."""
    char_classes = _classify_characters(pa.array(map(chr, range(256)))).take(data)
    non_ascii = np.flatnonzero(data >= 0x80)
    starts = np.append(
        np.flatnonzero(~_is_continuation_byte(data[non_ascii])), len(non_ascii)
    )
    characters = split_at_offsets(data[non_ascii], starts).dictionary_encode()
    class_lookup = _classify_characters(characters.dictionary.cast(pa.large_string()))
    char_classes[non_ascii] = np.repeat(
        class_lookup[characters.indices.to_numpy()], np.diff(starts)
    )
    return char_classes


def _classify_characters(characters: pa.Array) -> np.ndarray:
    masks = {
        _LETTER: pc.utf8_is_alpha(characters),
        _NUMBER: pc.utf8_is_numeric(characters),
        _BLANK: pc.match_substring_regex(characters, _WHITE_SPACE),
    }
    conditions = [mask.to_numpy(zero_copy_only=False) for mask in masks.values()]
    return np.select(conditions, list(masks), _OTHER).astype(np.uint8)


def _is_continuation_byte(data: np.ndarray) -> np.ndarray:
    """Return a mask of UTF-8 continuation bytes."""
    return data & 0xC0 == 0x80
