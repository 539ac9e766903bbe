"""Exact token counts without materializing token sequences.

Most pre-tokens in ordinary text match a vocabulary entry. The entries that encode to a single token
are identified when the vocabulary is loaded, so a matching pre-token counts as one with just a
lookup. BPE merging runs only on the remaining pre-tokens, and the results are cached per task.
"""

from __future__ import annotations

from array import array
from functools import partial
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from carelane.llm.batches import BoundedCache, batch_udf
from carelane.llm.columns import ColumnOrName, sanitize_text
from carelane.llm.pretokens import pretokenize
from carelane.llm.vocabulary import Vocabulary


def token_count(text: ColumnOrName, vocabulary: Vocabulary) -> Column:
    """Count the tokens in each text without truncation; a null or empty text counts as 0.

    No special tokens are added. An added token that appears in the text counts as one. This is a
    column function, so it causes no shuffle and does not affect other columns.
    """
    return batch_udf(TokenCounter(vocabulary).count, "long")(sanitize_text(text))


class TokenCounter:
    """Counts tokens in batches of texts."""

    def __init__(self, vocabulary: Vocabulary):
        self._added = vocabulary.added
        self._whole = pa.array(
            [*vocabulary.whole, *vocabulary.added], pa.large_binary()
        )
        self._known = BoundedCache(partial(_merged_length, vocabulary))

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the number of tokens in each non-null text."""
        unique_pieces, piece_indices, text_offsets = pretokenize(texts, self._added)
        needs_merge = ~pc.is_in(unique_pieces, self._whole).to_numpy(
            zero_copy_only=False
        )
        pieces_to_merge = unique_pieces.filter(needs_merge).to_numpy(
            zero_copy_only=False
        )
        counts = np.ones(len(unique_pieces), np.int64)
        counts[needs_merge] = [self._known[piece] for piece in pieces_to_merge]
        prefix_sums = np.append(0, counts[piece_indices].cumsum())
        return pa.array(np.diff(prefix_sums[text_offsets]))


def _merged_length(vocabulary: Vocabulary, piece: bytes) -> int:
    """Return a pre-token's token count after applying BPE merges, lowest rank first.

    A linked list of tokens and a heap of candidate merges keep long pre-tokens cheap.
    """
    get_rank = vocabulary.ranks.get
    num_bytes = len(piece)
    num_tokens = len(piece)
    # The trailing None is a sentinel after the last token and, as index -1, before the first.
    tokens = [*map(vocabulary.byte_tokens.__getitem__, piece), None]
    next_index = array("i", range(1, num_bytes + 1))
    prev_index = array("i", range(-1, num_bytes))
    # Pack the rank and position into one integer, which uses far less memory than a tuple.
    pair_ranks = enumerate(map(get_rank, pairwise(tokens)))
    heap = [rank * num_bytes + left for left, rank in pair_ranks if rank is not None]
    heapify(heap)
    while heap:
        rank, left = divmod(heappop(heap), num_bytes)
        right = next_index[left]
        if get_rank((tokens[left], tokens[right])) != rank:
            continue
        token = vocabulary.merged[rank]
        before = prev_index[left]
        after = next_index[right]
        tokens[left], tokens[right] = token, None
        next_index[left], prev_index[after] = after, left
        num_tokens -= 1
        if (rank := get_rank((tokens[before], token))) is not None:
            heappush(heap, rank * num_bytes + before)
        if (rank := get_rank((token, tokens[after]))) is not None:
            heappush(heap, rank * num_bytes + left)
    return num_tokens
