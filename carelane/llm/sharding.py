"""Uniformly shuffle rows into shards of exact sizes, with one exchange and no global sort.

Under a uniform permutation, the row counts that each partition sends to each shard form a
*communication matrix* with a multivariate hypergeometric distribution (Gustedt, SPAA 2003). This
matrix is sampled first. Each partition then permutes its rows and distributes them according to
its row of the matrix, and the rows are permuted again after the exchange.

Each shard is split into *pieces*, contiguous slot ranges no larger than the mean partition size.
Pieces are the matrix columns, so no task has to hold a whole shard. The matrix is never
materialized, since each task can derive its own row.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelane.llm.columns import restore_columns, stash_columns
from carelane.session import materialize

# Number of low bits that ``monotonically_increasing_id`` uses for the position within a partition.
_POSITION_BITS = 33


def shuffle_into_shards(df: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Shuffle rows uniformly, assigning a ``shard`` and a contiguous ``slot``, both zero-based.

    Shard sizes differ by at most one, with the larger shards first. Assignment ignores row values,
    so nulls and duplicate values or rows need no special handling and cause no skew. Existing
    ``shard`` and ``slot`` columns are overwritten. The result is deterministic given the same seed
    and input partitions.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    # Materialize so that a retried task sees each row at the position where it was counted.
    indexed_df = materialize(
        stash_columns(df, place=F.monotonically_increasing_id()), "placed"
    )
    partition_sizes = dict(
        indexed_df.groupBy(F.shiftright("place", _POSITION_BITS)).count().collect()
    )
    pieces_per_shard = max(1, math.ceil(len(partition_sizes) / shards))
    matrix = CommunicationMatrix(partition_sizes, shards, pieces_per_shard, seed)

    @F.arrow_udf("piece int, shard int, first_slot long, turn long")
    def assign_pieces(row_ids: pa.Array) -> pa.Array:
        return matrix.deal(row_ids)

    slot_offset = (
        F.row_number().over(Window.partitionBy("piece").orderBy("turn", "place")) - 1
    )
    sharded_df = (
        indexed_df.withColumn("dealt", assign_pieces("place"))
        .select(*indexed_df.columns, "dealt.*")
        .repartitionById(shards * pieces_per_shard, "piece")
        .withColumn("slot", F.col("first_slot") + slot_offset)
    )
    return restore_columns(sharded_df, df, "shard", "slot")


def write_shards(sharded_df: DataFrame, folder: str) -> None:
    """Write Parquet files to ``<folder>/shard=<n>/``, each in slot order, without a shuffle."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        folder
    )


class CommunicationMatrix:
    """Row counts sent from each input partition to each shard piece, given the partition sizes."""

    def __init__(
        self,
        partition_sizes: Mapping[int, int],
        shards: int,
        pieces_per_shard: int,
        seed: int,
    ):
        self._partitions = np.array(sorted(partition_sizes), np.int64)
        self._rows_before = np.cumsum(
            [0, *map(partition_sizes.get, sorted(partition_sizes))]
        )
        shard_sizes = _split_evenly(self._rows_before[-1], shards)
        piece_sizes = np.array(
            [_split_evenly(size, pieces_per_shard) for size in shard_sizes]
        )
        self._sizes = piece_sizes.ravel()
        self._first_slots = (piece_sizes.cumsum(axis=1) - piece_sizes).ravel()
        self._shards = np.repeat(np.arange(shards, dtype=np.int32), pieces_per_shard)
        self._seed = seed
        self._latest_hand: dict[int, np.ndarray] = {}

    def row(self, sender: int) -> np.ndarray:
        """Return the per-piece row counts for the partition at index ``sender``.

        Bisects the partition range down to that partition, splitting the piece quotas between the
        halves at each step. Each split is seeded by its range, so all tasks compute the same one.
        """
        quotas = self._sizes
        low = 0
        high = len(self._partitions)
        while high - low > 1:
            middle = (low + high) // 2
            rng = np.random.default_rng([self._seed, low, high])
            left_quotas = sample_hypergeometric(
                rng, quotas, self._rows_before[middle] - self._rows_before[low]
            )
            if sender < middle:
                quotas, high = left_quotas, middle
            else:
                quotas, low = quotas - left_quotas, middle
        return quotas

    def deal(self, row_ids: pa.Array) -> pa.StructArray:
        """Map each row id to its ``piece``, ``shard``, ``first_slot`` and sort key (``turn``)."""
        partitions, positions = np.divmod(row_ids.to_numpy(), 1 << _POSITION_BITS)
        senders = np.searchsorted(self._partitions, partitions)
        assignments = np.empty((2, len(row_ids)), np.int64)
        for sender in np.unique(senders).tolist():
            if sender not in self._latest_hand:
                self._latest_hand = {sender: self._hand(sender)}
            assignments[:, senders == sender] = self._latest_hand[sender][
                :, positions[senders == sender]
            ]
        piece_ids, sort_keys = assignments
        fields = [
            piece_ids,
            self._shards[piece_ids],
            self._first_slots[piece_ids],
            sort_keys,
        ]
        return pa.StructArray.from_arrays(
            fields, ["piece", "shard", "first_slot", "turn"]
        )

    def _hand(self, sender: int) -> np.ndarray:
        """Return the piece id and post-exchange sort key for each row in a partition."""
        rng = np.random.default_rng([self._seed, sender, sender + 1])
        piece_ids = rng.permutation(
            np.repeat(np.arange(len(self._sizes)), self.row(sender))
        )
        return np.stack([piece_ids, rng.integers(1 << 63, size=len(piece_ids))])


def sample_hypergeometric(
    rng: np.random.Generator, population: np.ndarray, num_draws: int
) -> np.ndarray:
    """Draw an exact multivariate hypergeometric sample, even beyond numpy's billion-item limit.

    Each round runs a Bernoulli trial per item. If too many succeed, sampling continues among the
    successes; otherwise they are accepted and sampling continues among the rest. Items are treated
    symmetrically, so all subsets of size ``num_draws`` are equally likely.
    """
    sampled = np.zeros_like(population)
    while num_draws:
        successes = rng.binomial(population, num_draws / population.sum())
        if successes.sum() > num_draws:
            population = successes
        else:
            sampled = sampled + successes
            population = population - successes
            num_draws = num_draws - successes.sum()
    return sampled


def _split_evenly(total: int, num_parts: int) -> np.ndarray:
    return total // num_parts + (np.arange(num_parts) < total % num_parts)
