"""Byte-pair encoding (BPE) by dynamic programming over prefixes, and the matching decoder.

A token sequence is the encoding of its bytes if and only if every adjacent pair of tokens is
unchanged when re-encoded together. Each prefix of a pre-token therefore has a unique last token:
of the tokens ending there, found with an Aho-Corasick automaton, it is the one that forms such a
valid pair with the preceding token. The ids are recovered by backtracking through that table. No
merges are applied, and the runtime is linear in the byte length, even for multi-megabyte
pre-tokens.

Encoding and decoding are column functions, so they need no shuffle and affect no other column.
"""

from __future__ import annotations

from array import array
from hashlib import sha256
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from carelane.llm.batches import (
    BoundedCache,
    batch_udf,
    get_bytes_and_offsets,
    get_offsets,
)
from carelane.llm.columns import (
    ColumnOrName,
    restore_columns,
    stash_columns,
    sanitize_text,
)
from carelane.llm.pretokens import pretokenize
from carelane.llm.vocabulary import Vocabulary


def encode(text: ColumnOrName, vocabulary: Vocabulary) -> Column:
    """Encode each full text as an ``array<int>`` of token ids, empty for null or empty text.

    No special tokens are inserted. An added token's string in the text is encoded as that token.
    """
    return batch_udf(Encoder(vocabulary).encode, "array<int>")(sanitize_text(text))


def decode(ids: ColumnOrName, vocabulary: Vocabulary) -> Column:
    """Decode each id array to text, including special tokens. Null decodes to an empty string.

    Null and unknown ids are skipped, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    return batch_udf(Decoder(vocabulary).decode, "string")(ids)


def with_tokens(
    docs: DataFrame, vocabulary: Vocabulary, text: ColumnOrName = "text"
) -> DataFrame:
    """Add ``token_ids``, the token count ``n_tokens``, and two audit checksums to each row.

    ``ids_sha256`` hashes the ids as little-endian 32-bit integers, and ``decoded_sha256`` hashes
    the decoded text. Existing columns with these four names are replaced. Duplicate rows are kept.
    """
    encoder = Encoder(vocabulary)
    decoder = Decoder(vocabulary)
    added_cols = ["token_ids", "n_tokens", "ids_sha256", "decoded_sha256"]

    # Use a single UDF, since Spark would re-encode the text for each function that reads the ids.
    def round_trip(texts: pa.Array) -> pa.Array:
        ids = encoder.encode(texts)
        tokens = ids.values.to_numpy().astype("<u4")
        spans = pairwise(get_offsets(ids).tolist())
        id_hashes = [sha256(tokens[start:stop]).hexdigest() for start, stop in spans]
        text_hashes = [
            sha256(text.as_buffer()).hexdigest() for text in decoder.decode(ids)
        ]
        counts = ids.value_lengths().cast(pa.int64())
        return pa.StructArray.from_arrays(
            [ids, counts, id_hashes, text_hashes], added_cols
        )

    schema = (
        "token_ids array<int>, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )
    encoded_df = stash_columns(
        docs, tokens=batch_udf(round_trip, schema)(sanitize_text(text))
    )
    return restore_columns(encoded_df.select("*", "tokens.*"), docs, *added_cols)


class Encoder:
    """Encodes batches of texts, caching the ids of each distinct pre-token within a task."""

    def __init__(self, vocabulary: Vocabulary):
        self._added = vocabulary.added
        self._known = BoundedCache(_PrefixTables(vocabulary).packed_ids)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each non-null text."""
        distinct, indices, bounds = pretokenize(texts, self._added)
        packed = [
            self._known[pretoken]
            for pretoken in distinct.to_numpy(zero_copy_only=False)
        ]
        data, offsets = get_bytes_and_offsets(
            pa.array(packed, pa.large_binary()).take(indices)
        )
        return pa.ListArray.from_arrays(offsets[bounds] // 4, data.view(np.int32))


class _PrefixTables:
    """Encodes a pre-token by finding the last token of every prefix and backtracking."""

    def __init__(self, vocabulary: Vocabulary):
        self._added = vocabulary.added
        self._lengths = [len(token_bytes) for token_bytes in vocabulary.spellings]
        self._stay_apart = BoundedCache(vocabulary.stay_apart, limit=150_000)
        self._suffixes = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for token_bytes, token in vocabulary.whole.items():
            self._suffixes.add_word(token_bytes.decode("latin-1"), token)
        self._suffixes.make_automaton()

    def packed_ids(self, pretoken: bytes) -> bytes:
        """Return the token ids packed as 32-bit integers, which use far less memory than a list."""
        if pretoken in self._added:
            return array("i", [self._added[pretoken]]).tobytes()
        lengths = self._lengths
        is_valid_pair = self._stay_apart
        last_token, prefix_len = [], 0
        for end, token in self._suffixes.iter(pretoken.decode("latin-1")):
            if end == prefix_len:
                prev_end = end - lengths[token]
                if prev_end < 0 or is_valid_pair[last_token[prev_end], token]:
                    last_token.append(token)
                    prefix_len += 1
        ids = array("i")
        while prefix_len:
            token = last_token[prefix_len - 1]
            ids.append(token)
            prefix_len -= lengths[token]
        ids.reverse()
        return ids.tobytes()


class Decoder:
    """Decodes batches of token id lists by concatenating the tokens' bytes."""

    def __init__(self, vocabulary: Vocabulary):
        self._unknown = len(vocabulary.spellings)
        self._spellings = pa.array([*vocabulary.spellings, b""], pa.large_binary())

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Return the decoded text of each list of token ids."""
        tokens = id_lists.flatten().fill_null(self._unknown).to_numpy()
        tokens = np.where(
            (tokens >= 0) & (tokens < self._unknown), tokens, self._unknown
        )
        data, offsets = get_bytes_and_offsets(self._spellings.take(tokens))
        bounds = np.append(0, id_lists.value_lengths().fill_null(0).to_numpy().cumsum())
        texts = (
            data[start:stop].data for start, stop in pairwise(offsets[bounds].tolist())
        )
        return pa.array([str(text, "utf-8", "replace") for text in texts], pa.string())
