"""Merkle manifest of a table: one root for all rows, and for every row a witness that it belongs under the root.

Rows are leaves, ordered within their group.  Every 8 consecutive nodes become one,
level by level, until a group has one node left, its subroot; the subroots are joined
to one root in the same way.

The leaves of a group are numbered by Spark and cut into aligned blocks.  A task
appends the leaves of a block one after the other.  When a run of 8 is complete, each
of its subtrees gets the digests of its siblings as the next step of its witness.  The
blocks' roots are appended in the same way, and their steps lengthen the witnesses of
all leaves below them.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.operators.ranking import grouped_rank
from salesmart.session import materialize

RUN = 8
#: Levels of a block: 8 ** 4 leaves are handled together.
LEVELS = 4
_HEX = 64
#: Rows with their witnesses that are handed to Spark at once.
_ROWS = 1024
_PROOF = "array<struct<left: string, right: string>>"


def record_digest(*values: Column) -> Column:
    """SHA-256 of a record, in hex; each value is written with its length, so that no two records read the same."""
    written = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in written)), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that `leaf` leads to with the siblings in `proof`."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 over all siblings of a proof, from the leaf up."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), ""), 256)


class Frontier:
    """The open subtrees of a block.  `steps[level]` holds one witness step for every node that has its siblings."""

    def __init__(self):
        self.open: list[list[str]] = [[]]
        self.steps: list[list[tuple[str, str]]] = [[]]

    def append(self, digest: str, level: int = 0) -> None:
        if level == len(self.open):
            self.open.append([])
            self.steps.append([])
        self.open[level].append(digest)
        if len(self.open[level]) == RUN:
            self.complete(level)

    def complete(self, level: int) -> None:
        """Join the open nodes of a level to one node of the next."""
        joined = "".join(self.open[level])
        self.open[level] = []
        self.steps[level] += [(joined[:k], joined[k + _HEX:]) for k in range(0, len(joined), _HEX)]
        self.append(sha256(joined.encode()).hexdigest(), level + 1)

    def finish(self, levels: int | None) -> str:
        """Complete all runs up to `levels`, or until one node is left, and return the last node."""
        level = 0
        while level != levels and (levels or len(self.open[level]) != 1 or any(self.open[level + 1:])):
            if self.open[level]:
                self.complete(level)
            level += 1
        return self.open[level][0]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each block; they arrive sorted by group, block and place."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        names = list(zip(batch.column("set").to_pylist(), batch.column("block").to_pylist()))
        start = 0
        for row, name in enumerate(names):
            if name != last:
                if row > start:
                    held.append(batch.slice(start, row - start))
                if held:
                    yield pa.Table.from_batches(held)
                held, start, last = [], row, name
        held.append(batch.slice(start))
    if held and sum(map(len, held)):
        yield pa.Table.from_batches(held)


def _grown(digests: list[str], block: int, levels: int) -> tuple[Frontier, str]:
    """Append one block.  Only a group's first block can be its only one, which then ends at the group's subroot."""
    frontier = Frontier()
    for digest in digests:
        frontier.append(digest)
    return frontier, frontier.finish(levels if block else None)


def _roots(levels: int):
    """Reduce each block to its last node."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _blocks(batches):
            block = rows["block"][0].as_py()
            digest = _grown(rows["digest"].to_pylist(), block, levels)[1]
            yield pa.record_batch([rows["set"].chunk(0)[:1], pa.array([block]), pa.array([digest])], names=["set", "place", "digest"])

    return run


def _witnesses(levels: int):
    """Give each node of a block its proof.  The first row of a block holds the steps above it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _blocks(batches):
            above, own = rows.slice(0, 1).to_pylist()[0], rows.slice(1)
            frontier, _ = _grown(own["digest"].to_pylist(), above["block"], levels)
            grown = [level for level in frontier.steps if level]
            steps = [*(s for level in grown for s in level), *((s["left"], s["right"]) for s in above["proof"])]
            left, right = (pa.array([s[k] for s in steps], pa.string()) for k in (0, 1))
            begins = np.cumsum([0, *map(len, grown)])
            for start in range(0, len(own), _ROWS):
                part = own.slice(start, _ROWS).combine_chunks()
                leaf = np.arange(start, start + len(part))
                used = np.zeros((len(part), len(grown) + len(above["proof"])), dtype=np.int64)
                for k in range(len(grown)):
                    used[:, k] = begins[k] + leaf // RUN ** k
                used[:, len(grown):] = np.arange(begins[-1], len(steps))
                taken = pa.array(used.ravel())
                proof = pa.ListArray.from_arrays(pa.array(np.arange(len(part) + 1, dtype=np.int32) * used.shape[1]),
                                                 pa.StructArray.from_arrays([left.take(taken), right.take(taken)], names=["left", "right"]))
                same = [pa.array([above[c]] * len(part), pa.string()) for c in ("subroot", "root")]
                whole = [part[c].chunk(0) for c in ("set", "place", "row", "digest")]
                yield pa.record_batch([*whole, *same, proof], names=["set", "place", "row", "digest", "subroot", "root", "proof"])

    return run


def _by_block(nodes: DataFrame) -> DataFrame:
    return nodes.repartition("set", "block").sortWithinPartitions("set", "block", F.col("place").asc_nulls_first())


def _block_of(nodes: DataFrame, levels: int) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("place") / RUN ** levels))


def _layers(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """`nodes`, the roots of its blocks, the roots of these roots' blocks and so on, to one node for each group."""
    layers = [nodes]
    while True:
        roots = materialize(_by_block(_block_of(layers[-1], levels)).select("set", "block", "digest")
                            .mapInArrow(_roots(levels), "set string, place long, digest string"), "manifest-roots")
        layers.append(roots)
        if roots.filter("place > 0").isEmpty():
            return layers


def _descend(layers: list[DataFrame], above: DataFrame, levels: int) -> DataFrame:
    """Hand the steps above each group's last node down to all nodes of the first layer."""
    for nodes in reversed(layers[:-1]):
        if "row" not in nodes.columns:
            nodes = nodes.withColumn("row", F.lit(None).cast("int"))
        upper = above.select("set", F.col("place").alias("block"), "subroot", "root", "proof")
        kind = nodes.schema["row"].dataType.simpleString()
        above = (_by_block(_block_of(nodes, levels).unionByName(upper, allowMissingColumns=True))
                 .mapInArrow(_witnesses(levels), f"set string, place long, row {kind}, digest string, subroot string, root string, proof {_PROOF}"))
    return above


def attach_witnesses(rows: DataFrame, key: str = "doc_id", group: str = "lang", leaf: str = "leaf", name: str = "witness",
                     levels: int = LEVELS) -> DataFrame:
    """Add one struct column (subroot, root, proof) to `rows`, whose column `leaf` holds each row's SHA-256 in hex.

    `proof` lists, from the leaf up, the joined digests left and right of the node among
    its run; a run of one has two empty strings.  Leaves follow `key`, null first, then
    `leaf`; groups follow their text bytewise, null first.  An empty table gives no rows.
    Rows are sorted and shuffled with all their columns, so leave the texts out.  A task
    handles 8 ** `levels` leaves together; this does not change the result.
    """
    own = rows.select(F.struct(*(F.col(f"`{c}`") for c in rows.columns)).alias("row"), F.col(group).cast("string").alias("set"),
                      F.col(leaf).alias("digest"), F.col(key).alias("key"))
    placed = materialize(grouped_rank(own, ["set"], [F.col("key").asc_nulls_first(), F.col("digest")], "place", rank_type="long")
                         .select("set", F.col("place") - 1, "row", "digest").toDF("set", "place", "row", "digest"), "manifest-leaves")
    layers = _layers(placed, levels)

    subroots = grouped_rank(layers[-1].select(F.lit("").alias("all"), F.struct("set").alias("row"), "digest"), ["all"],
                            [F.col("row.set").asc_nulls_first()], "place", rank_type="long")
    top = _layers(materialize(subroots.select(F.col("all").alias("set"), (F.col("place") - 1).alias("place"), "row", "digest"), "manifest-subroots"), levels)
    root = top[-1].select("set", "place", F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"), F.array().cast(_PROOF).alias("proof"))
    groups = materialize(_descend(top, root, levels).select("row.set", F.lit(0).cast("long").alias("place"), F.col("digest").alias("subroot"), "root", "proof"),
                         "manifest-groups")
    return _descend(layers, groups, levels).select("row.*", F.struct("subroot", "root", "proof").alias(name))
