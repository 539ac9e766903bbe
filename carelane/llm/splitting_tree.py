"""Split exact quotas across shards with a tree of multivariate hypergeometric draws, in SQL.

Each node covers a range of shards and holds a run of consecutive positions per source. It samples
its lower half's share without replacement and assigns the remainder to the upper half. Per-shard
counts are distributed as if a uniform random permutation had been sliced into shards, and no
position is assigned twice. All randomness comes from hashes, so task retries are deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_LEVELS_PER_STAGE = 5

# Sample how many of ``urn.wanted`` items, drawn from ``urn.items``, belong to ``run``. This uses the
# Gumbel-max trick: scan the values in order, updating the log-weight incrementally, and take the
# argmax of log-weight plus Gumbel noise. By Hoeffding's bound, the values beyond the tail radius
# have a total probability below 2^-59.
_MEAN = "double(urn.wanted) * run.size / urn.items"
_TAIL_RADIUS = "sqrt(21 * least(urn.wanted, run.size))"
_LOWER_BOUND = (
    f"greatest(0, urn.wanted + run.size - urn.items, floor({_MEAN} - {_TAIL_RADIUS}))"
)
_UPPER_BOUND = f"least(urn.wanted, run.size, ceil({_MEAN} + {_TAIL_RADIUS}))"
_PMF_RATIO = """double(run.size - k) * (urn.wanted - k)
    / (k + 1) / (urn.items - run.size - urn.wanted + k + 1)"""
_UNIFORM = "(shiftrightunsigned(xxhash64(seed, low, high, run.source, k), 12) + 0.5d) / pow(2, 52)"
_SAMPLE_STEP_SQL = f"""aggregate(
    sequence({_LOWER_BOUND}, {_UPPER_BOUND}),
    (0d as weight, (double('-inf') as merit, 0L as value) as best),
    (scan, k) -> (
        scan.weight + ln({_PMF_RATIO}) as weight,
        greatest(scan.best, (scan.weight - ln(-ln({_UNIFORM})) as merit, k as value)) as best),
    scan -> (
        urn.items - run.size as items,
        urn.wanted - scan.best.value as wanted,
        array_append(urn.drawn, scan.best.value) as drawn))"""

# Sample the runs sequentially, each conditional on the previous draws.
_SAMPLE_RUNS_SQL = f"""aggregate(
    runs, (items, wanted, cast(array() as array<bigint>) as drawn), (urn, run) -> {_SAMPLE_STEP_SQL}).drawn"""

_LOWER_RUNS = "(run.source as source, run.first as first, n as size)"
_UPPER_RUNS = "(run.source as source, run.first + n as first, run.size - n as size)"


def split_quotas(quotas: DataFrame, num_shards: int, seed: int) -> DataFrame:
    """Assign each ``source``'s positions in ``[0, quota)`` to shards.

    Returns one row per ``source`` and ``position``, with its ``shard``. Shard sizes differ by at
    most one. A node holds one entry per source, so use no more than about ten thousand sources;
    quotas and the number of shards are not limited.
    """
    runs_sql = (
        "sort_array(collect_list((source, 0L as first, bigint(quota) as size))) as runs"
    )
    nodes = quotas.filter("quota > 0").selectExpr(
        f"{seed}L as seed",
        "sum(quota) as total",
        "0 as low",
        f"{num_shards} as high",
        runs_sql,
    )

    def shard_offset_sql(shard: str) -> str:
        return f"({shard} * (total div {num_shards}) + least({shard}, total % {num_shards}))"

    def child_node_sql(low: str, high: str, run_struct: str) -> str:
        nonempty_runs = f"filter(zip_with(runs, drawn, (run, n) -> {run_struct}), run -> run.size > 0)"
        return f"({low} as low, {high} as high, {nonempty_runs} as runs)"

    children_sql = f"{child_node_sql('low', 'middle', _LOWER_RUNS)}, {child_node_sql('middle', 'high', _UPPER_RUNS)}"
    for level in range((num_shards - 1).bit_length()):
        if level and level % _LEVELS_PER_STAGE == 0:
            shuffle_partitions = int(
                quotas.sparkSession.conf.get("spark.sql.shuffle.partitions")
            )
            nodes = nodes.repartition(min(shuffle_partitions, 1 << level), "low")
        nodes = (
            nodes.withColumn("middle", F.expr("int((low + high) div 2)"))
            .withColumn(
                "items",
                F.expr(f"{shard_offset_sql('high')} - {shard_offset_sql('low')}"),
            )
            .withColumn(
                "wanted",
                F.expr(f"{shard_offset_sql('middle')} - {shard_offset_sql('low')}"),
            )
            .withColumn("drawn", F.expr(_SAMPLE_RUNS_SQL))
            .selectExpr("seed", "total", f"inline(array({children_sql}))")
            .filter("size(runs) > 0")
        )
    return nodes.selectExpr("low as shard", "inline(runs)").selectExpr(
        "source", "explode(sequence(first, first + size - 1)) as position", "shard"
    )
