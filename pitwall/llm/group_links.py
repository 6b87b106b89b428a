"""Connected components under a pairwise predicate, within groups of any size.

Pairs are compared on executors in *tiles* of bounded weight, and each tile emits only a spanning forest.
Most groups fit in one tile. Larger groups are split into blocks, each evaluated with a small shared sample
of *pivots* from the group. Members connected to the highest-degree pivot are *settled*: they need no further
comparison with each other, so a large cluster of near-duplicates takes linear time. The remaining members
are then compared against every block, so no edge that could merge two components is missed.
"""

from collections.abc import Callable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.operators.joins import broadcast_if_small
from pitwall.operators.picks import first_per_key, top_n_per_key
from pitwall.scratch import stage

# Takes payloads and the indices of the probes among them; returns a probe-by-payload boolean match matrix.
PairPredicate = Callable[[list[np.ndarray], np.ndarray], np.ndarray]

_PIVOTS_PER_GROUP = 16
_PIVOT_FANOUT = 1024
_TILE_KEY = ["group", "low", "high"]
_TILE_RESULT_SCHEMA = pa.schema(
    {
        "group": pa.int64(),
        "doc_id": pa.int64(),
        "root": pa.int64(),
        "settled": pa.bool_(),
    }
)
_ROWS_PER_BATCH = 10_000


def assign_blocks(members: DataFrame) -> DataFrame:
    """Assign each member a `block` out of its group's `blocks`, dropping singleton groups.

    Each member has a `group`, a `doc_id` and a `weight` (the fraction of a block it occupies). Groups with
    identical membership are deduplicated.
    """
    group_stats = members.groupBy("group").agg(
        F.count("*").alias("size"),
        F.min("doc_id").alias("least"),
        F.bit_xor(F.xxhash64("doc_id")).alias("digest"),
        _block_count(F.lit(True)).alias("blocks"),
    )
    distinct_groups = first_per_key(
        group_stats.filter(F.col("size") > 1), ["size", "least", "digest"], ["group"]
    )
    block_counts = broadcast_if_small(stage(distinct_groups.select("group", "blocks")))
    return members.join(block_counts, "group").withColumn(
        "block", _block_id(F.col("blocks"))
    )


def find_spanning_edges(members: DataFrame, predicate: PairPredicate) -> DataFrame:
    """Return (`doc_id`, `root`) edges that span exactly the components `predicate` defines within each group.

    `members` is the output of `assign_blocks`, with a `payload` column of 64-bit words.
    """
    members = stage(members.withColumn("on_panel", F.lit(False)))
    multi_block_members = members.filter(F.col("blocks") > 1)
    diagonal_tile_cols = {
        "low": F.col("block"),
        "high": F.col("block"),
        "is_probe": F.lit(True),
    }
    tile_results = stage(
        _evaluate_tiles(
            members.unionByName(_replicate_pivots(multi_block_members)).withColumns(
                diagonal_tile_cols
            ),
            predicate,
        )
    )
    unsettled = stage(
        tile_results.filter(~F.col("settled")).select(
            "group", "doc_id", F.lit(True).alias("is_probe")
        )
    )
    if unsettled.isEmpty():
        return _extract_edges(tile_results)
    flagged_members = multi_block_members.join(
        broadcast_if_small(unsettled), ["group", "doc_id"], "left"
    ).fillna(False, ["is_probe"])
    return _extract_edges(tile_results).union(
        _extract_edges(_evaluate_tiles(_build_probe_tiles(flagged_members), predicate))
    )


def _replicate_pivots(members: DataFrame) -> DataFrame:
    """Replicate each group's pivots to all its blocks, fanning out in two stages so no one task makes every copy."""
    last_block = F.col("blocks") - 1
    return (
        top_n_per_key(
            members, ["group"], [F.hash("doc_id"), "doc_id"], _PIVOTS_PER_GROUP
        )
        .withColumn(
            "place",
            F.explode(
                F.sequence(F.lit(0), F.least(last_block, F.lit(_PIVOT_FANOUT - 1)))
            ),
        )
        .repartition("group", "place")
        .withColumn(
            "block", F.explode(F.sequence("place", last_block, F.lit(_PIVOT_FANOUT)))
        )
        .withColumn("on_panel", F.lit(True))
        .drop("place")
    )


def _build_probe_tiles(members: DataFrame) -> DataFrame:
    """Build tiles that pair each probe block with every block in its group."""
    is_probe, num_probe_blocks, num_settled_blocks = map(
        F.col, ("is_probe", "probing", "settled")
    )
    block_counts = members.groupBy("group").agg(
        _block_count(is_probe).alias("probing"),
        _block_count(~is_probe).alias("settled"),
    )
    block = F.when(is_probe, _block_id(num_probe_blocks)).otherwise(
        num_probe_blocks + _block_id(num_settled_blocks)
    )
    num_partners = F.when(is_probe, num_probe_blocks + num_settled_blocks).otherwise(
        num_probe_blocks
    )
    return (
        members.join(
            broadcast_if_small(stage(block_counts.filter(num_probe_blocks > 0))),
            "group",
        )
        .withColumn("partner", F.explode(F.sequence(F.lit(0), num_partners - 1)))
        .withColumns(
            {"low": F.least(block, "partner"), "high": F.greatest(block, "partner")}
        )
    )


def _block_count(condition: Column) -> Column:
    """Count the blocks needed for a group's members matching `condition`. Decimals keep the sum order-independent."""
    return F.ceil(
        F.sum(F.when(condition, F.col("weight")).otherwise(0).cast("decimal(8,7)"))
    ).cast("long")


def _block_id(num_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("doc_id"), num_blocks)


def _extract_edges(tile_results: DataFrame) -> DataFrame:
    return tile_results.filter(F.col("doc_id") != F.col("root")).select(
        "doc_id", "root"
    )


def _evaluate_tiles(tiles: DataFrame, predicate: PairPredicate) -> DataFrame:
    """Compute each member's `root` within its tile, and the `settled` flag for non-pivots in tiles with pivots."""
    columns = [*_TILE_KEY, "doc_id", "is_probe", "on_panel"]

    def iter_members(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            values, offsets = (
                batch["payload"].values.to_numpy().view(np.uint64),
                batch["payload"].offsets.to_pylist(),
            )
            payloads = (values[start:end] for start, end in pairwise(offsets))
            yield from zip(*(batch[name].to_pylist() for name in columns), payloads)

    def evaluate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = []
        for _, tile in groupby(
            iter_members(batches), itemgetter(slice(len(_TILE_KEY)))
        ):
            if len(results) >= _ROWS_PER_BATCH:
                yield pa.record_batch(list(zip(*results)), schema=_TILE_RESULT_SCHEMA)
                results = []
            groups, _, _, doc_ids, is_probe, is_pivot, payloads = zip(*tile)
            roots, settled = _evaluate_tile(
                list(payloads),
                np.flatnonzero(is_probe),
                np.flatnonzero(is_pivot),
                predicate,
            )
            results.extend(
                zip(groups, doc_ids, (doc_ids[root] for root in roots), settled)
            )
        if results:
            yield pa.record_batch(list(zip(*results)), schema=_TILE_RESULT_SCHEMA)

    sorted_tiles = (
        tiles.select(*columns, "payload")
        .repartition(*_TILE_KEY)
        .sortWithinPartitions(*_TILE_KEY, "doc_id")
    )
    return sorted_tiles.mapInArrow(
        evaluate_partition, "group long, doc_id long, root long, settled boolean"
    )


def _evaluate_tile(
    payloads: list[np.ndarray],
    probes: np.ndarray,
    pivots: np.ndarray,
    predicate: PairPredicate,
) -> tuple[list, list]:
    adjacency = np.eye(len(payloads), dtype=bool)
    adjacency[probes] |= predicate(payloads, probes)
    adjacency |= adjacency.T
    roots = _find_component_roots(adjacency)
    settled = np.full(len(payloads), None)
    if len(pivots):
        # Degree counts only edges between pivots, so every block in a group selects the same hub.
        hub = pivots[adjacency[np.ix_(pivots, pivots)].sum(axis=1).argmax()]
        settled[:] = (roots == roots[hub]).tolist()
        settled[pivots] = None
    return roots.tolist(), settled.tolist()


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Label each node with the lowest index in its connected component, using breadth-first search."""
    roots = np.full(len(adjacency), -1)
    for start_node in range(len(adjacency)):
        frontier = [start_node] if roots[start_node] < 0 else []
        while len(frontier):
            roots[frontier] = start_node
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots
