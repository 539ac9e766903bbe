"""Load a byte-level BPE vocabulary from a tokenizer file and build lookup tables from its merges."""

from __future__ import annotations

import json
import math
import os
from collections.abc import Mapping, Sequence
from pathlib import Path

DEFAULT_TOKENIZER = "byte_bpe_50k.json"


class Vocabulary:
    """The tokens and merges of a tokenizer.

    ``spellings`` maps each token id to its bytes. ``ranks`` maps each mergeable pair to its rank,
    and ``merged`` maps each rank to the resulting token id. ``added`` holds the added tokens, which
    are split out before pre-tokenization. ``whole`` maps each byte string that encodes to a single
    token on its own to that token's id.
    """

    def __init__(
        self,
        ids: Mapping[bytes, int],
        merges: Sequence[tuple[bytes, bytes]],
        added: Mapping[bytes, int],
    ):
        bytes_by_id = {
            token_id: token for token, token_id in (*ids.items(), *added.items())
        }
        self.spellings = [
            bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 1)
        ]
        self.added = dict(added)
        self.byte_tokens = [ids[bytes([byte])] for byte in range(256)]
        self.merged = [ids[left + right] for left, right in merges]
        self.ranks: dict[tuple[int, int], int] = {}
        self._pairs = [(ids[left], ids[right]) for left, right in merges]
        self._made_at = dict.fromkeys(self.byte_tokens, -1)

        # By induction: a token round-trips (its bytes encode back to it) if both of its halves do,
        # and no earlier merge crosses the boundary between them.
        round_trip_ids = set(self.byte_tokens)
        for rank, (pair, token_id) in enumerate(zip(self._pairs, self.merged)):
            if token_id in self._made_at or not all(
                half in self._made_at for half in pair
            ):
                raise ValueError(
                    f"merge {rank} repeats a token, or uses one that is made later"
                )
            if round_trip_ids.issuperset(pair) and self.stay_apart(pair):
                round_trip_ids.add(token_id)
            self.ranks[pair] = self._made_at[token_id] = rank
        self.whole = {
            self.spellings[token_id]: token_id for token_id in sorted(round_trip_ids)
        }

    def stay_apart(self, pair: tuple[int, int]) -> bool:
        """Return whether the concatenated bytes of two ``whole`` tokens encode to the same pair.

        Undoes their merges in reverse rank order. Each step exposes two tokens that were adjacent
        at the boundary; their merge must not take priority over the one that consumed either token.
        """
        left, right = pair
        rank_limit = math.inf
        while self.ranks.get((left, right), math.inf) >= rank_limit:
            left_rank = self._made_at[left]
            right_rank = self._made_at[right]
            if left_rank > right_rank:
                left = self._pairs[left_rank][1]
                rank_limit = left_rank
            elif right_rank >= 0:
                # On equal ranks the leftmost pair merges first, which here is the boundary pair.
                right = self._pairs[right_rank][0]
                rank_limit = right_rank + 1
            else:
                return True
        return False


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Read a ``tokenizers`` JSON file; by default ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``.

    The file is only needed on the driver. Raises ValueError for settings that would produce
    different ids than plain byte-level BPE. Truncation and padding are not applied.
    """
    file = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    tokenizer = json.loads(file.read_text(encoding="utf-8"))
    if not _is_plain_byte_level(tokenizer):
        raise ValueError(f"{file.name} is not a plain byte-level BPE tokenizer")
    model = tokenizer["model"]
    alphabet = _byte_alphabet()
    added = {token["content"]: token["id"] for token in tokenizer["added_tokens"]}

    def to_bytes(token: str) -> bytes:
        return token.translate(alphabet).encode("latin-1")

    merges = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    return Vocabulary(
        {
            to_bytes(token): token_id
            for token, token_id in model["vocab"].items()
            if token not in added
        },
        [(to_bytes(left), to_bytes(right)) for left, right in merges],
        {token.encode(): token_id for token, token_id in added.items()},
    )


def _is_plain_byte_level(tokenizer: dict) -> bool:
    model = tokenizer["model"]
    pre_tokenizer = tokenizer.get("pre_tokenizer") or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_flags = ("single_word", "lstrip", "rstrip")
    return (
        model.get("type", "BPE") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not tokenizer.get("normalizer")
        and not any(map(model.get, unsupported_options))
        and not any(
            token.get(flag)
            for token in tokenizer["added_tokens"]
            for flag in unsupported_flags
        )
    )


def _byte_alphabet() -> dict[int, int]:
    """Map the code points from U+0100 to the space and non-printable bytes they represent."""
    escaped_bytes = [
        byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
    ]
    return dict(enumerate(escaped_bytes, start=0x100))
