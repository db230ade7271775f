"""Near-duplicate vectors through an inverted multi-index.

Each half of a vector has its own codebook, and every pair of codewords is a cell
of the index.  A vector is stored in its nearest cell and looks for links in the
cells that a multi-sequence traversal visits first.  How many it visits is set so
that pairs right at the threshold are found at the target rate.  Candidates are
verified by their cosine in double precision, tile by tile.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.components import connected_components
from salesmart.session import materialize

#: Vectors that the codebooks are fitted on, however many there are.
SAMPLE = 20_000
#: Vectors that a cell holds on average.
CELL_ROWS = 500
#: Share of pairs at exactly the threshold that the visited cells must contain.
TARGET_RECALL = 0.995
#: Cells that are ranked at once while the number of visits is worked out; bounds memory at any number of cells.
RANKED_CELLS = 1 << 20
#: Stored and searching vectors of one tile; fuller cells are split into several.
TILE_STORED, TILE_SEARCHING = 2_000, 20_000


def fit_codebook(rows: np.ndarray, size: int, rounds: int = 12, seed: int = 5) -> np.ndarray:
    """k-means centres of `rows`; centres without members keep their place."""
    centres = rows[np.random.default_rng(seed).choice(len(rows), size, replace=len(rows) < size)].copy()
    for _ in range(rounds):
        nearest = _distances(rows, centres).argmin(axis=1)
        counts = np.bincount(nearest, minlength=size)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, rows)
        centres[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centres


def _distances(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (rows**2).sum(axis=1)[:, None] - 2 * rows @ centres.T + (centres**2).sum(axis=1)


def visit_cells(rows: np.ndarray, first: np.ndarray, second: np.ndarray, visits: int) -> np.ndarray:
    """The `visits` nearest cells of each unit vector, nearest first.

    The cell made of the a-th and b-th nearest codewords cannot come before the
    (a+1)(b+1) - 1 cells that are nearer in both halves, so the traversal only
    looks at pairs of ranks whose product allows a place.
    """
    half = rows.shape[1] // 2
    near, far = _distances(rows[:, :half], first), _distances(rows[:, half:], second)
    order1, order2 = near.argsort(axis=1, kind="stable"), far.argsort(axis=1, kind="stable")
    a, b = np.array([(a, b) for a in range(len(first)) for b in range(len(second)) if (a + 1) * (b + 1) <= visits]).T
    sums = np.take_along_axis(near, order1, 1)[:, a] + np.take_along_axis(far, order2, 1)[:, b]
    best = sums.argsort(axis=1, kind="stable")[:, :visits]
    return np.take_along_axis(order1, a[best], 1) * len(second) + np.take_along_axis(order2, b[best], 1)


def needed_visits(rows: np.ndarray, first: np.ndarray, second: np.ndarray, threshold: float) -> int:
    """Fewest visits with which pairs at exactly `threshold` meet at the target rate."""
    random = np.random.default_rng(3)
    rows = rows[random.choice(len(rows), min(len(rows), 4000), replace=False)]
    side = random.normal(size=rows.shape)
    side -= (side * rows).sum(axis=1)[:, None] * rows
    side /= np.maximum(np.linalg.norm(side, axis=1), 1e-12)[:, None]
    twins = threshold * rows + math.sqrt(max(0.0, 1 - threshold**2)) * side
    cells = len(first) * len(second)
    place, step = np.empty(len(rows), np.int64), max(1, RANKED_CELLS // cells)
    for at in range(0, len(rows), step):
        part = slice(at, at + step)
        seen, back = visit_cells(rows[part], first, second, cells), visit_cells(twins[part], first, second, cells)
        # Either of a pair may find the other.
        place[part] = np.minimum((seen == back[:, :1]).argmax(axis=1), (back == seen[:, :1]).argmax(axis=1))
    # A few cells more keep small tables exact.
    return max(8, int(np.sort(place)[min(len(place) - 1, math.ceil(TARGET_RECALL * len(place)))]) + 1)


def _unit(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Rows as unit vectors in double precision."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    rows = np.asarray(vectors.flatten()).astype(np.float64).reshape(len(vectors), -1)
    return rows / np.linalg.norm(rows, axis=1)[:, None]


def _placed(first: np.ndarray, second: np.ndarray, visits: int):
    def run(batches):
        for batch in batches:
            if batch.num_rows:
                cells = visit_cells(_unit(batch.column("vector")), first, second, visits).astype(np.int32)
                edges = pa.array(np.arange(0, cells.size + 1, cells.shape[1], dtype=np.int32))
                yield pa.record_batch([*batch.columns, pa.ListArray.from_arrays(edges, pa.array(cells.ravel()))], names=[*batch.schema.names, "cells"])

    return run


def _no_links() -> pa.Table:
    return pa.table({k: pa.array([], pa.int64()) for k in ("id", "links", "hub")})


def _tile(threshold: float):
    """Compare the searching vectors of one tile with its stored ones."""

    def run(table: pa.Table) -> pa.Table:
        stored = table.filter(table["stored"])
        searching = table.filter(pa.compute.invert(table["stored"]))
        if not len(stored) or not len(searching):
            return _no_links()
        m, q = np.asarray(stored["id"]), np.asarray(searching["id"])
        near = _unit(searching["vector"]) @ _unit(stored["vector"]).T >= threshold
        near &= q[:, None] != m
        rows, columns = np.flatnonzero(near.any(axis=1)), np.flatnonzero(near.any(axis=0))
        if not len(rows):
            return _no_links()
        near, q, m = near[np.ix_(rows, columns)], q[rows], m[columns]
        times_q, times_m = np.asarray(searching["times"])[rows], np.asarray(stored["times"])[columns]
        # A stored vector counts the link here only if it does not visit the other's cell itself.
        home = np.array([c[0] for c in searching["cells"].take(rows).to_pylist()])
        visited = np.array(stored["cells"].take(columns).to_pylist())
        missed = near.copy()
        for cell in np.unique(home):
            missed[np.ix_(home == cell, (visited == cell).any(axis=1))] = False
        ids, links = np.concatenate([q, m]), np.concatenate([near @ times_m, times_q @ missed])
        # The least id of every group that hangs together within the tile.
        top = np.iinfo(np.int64).max
        of_m, before = m.copy(), None
        while before is None or (of_m != before).any():
            before = of_m.copy()
            of_q = np.minimum(q, np.where(near, of_m, top).min(axis=1))
            of_m = np.minimum(of_m, np.where(near, of_q[:, None], top).min(axis=0))
        hubs = np.concatenate([of_q, of_m])
        return pa.table({"id": ids, "links": links, "hub": hubs})

    return run


def near_duplicates(vectors: DataFrame, threshold: float = 0.93, key: str = "vec_id", vector: str = "embedding",
                    label: str = "label") -> DataFrame:
    """Link vectors of equal label whose cosine is at least `threshold`.

    Returns (key, n_links, component_id, kept): how many other vectors are linked
    directly, the least key reachable through links, and whether that is the
    vector itself.  Keys are unique integers.  Equal vectors are compared once and
    counted as often as they occur.  A vector links with nothing if it or its label
    is null, if it is all zeros, or if a component is null or not finite; vectors
    of different lengths never link.
    """
    spark = vectors.sparkSession
    own = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"), F.col(label).alias("label"))
    usable = (F.col("label").isNotNull() & F.coalesce(F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf")))), F.lit(False))
              & F.coalesce(F.exists("vector", lambda x: x != 0), F.lit(False)))
    valid = own.filter(usable)
    different = materialize(valid.groupBy("label", "vector").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("times")), "different-vectors")
    found = None
    for width, rows in sorted((r["width"], r["n"]) for r in different.groupBy(F.size("vector").alias("width")).agg(F.count(F.lit(1)).alias("n")).collect()):
        part = _linked(different.filter(F.size("vector") == width), rows, threshold)
        found = part if found is None else found.unionByName(part)
    if found is None:
        found = spark.createDataFrame([], "id long, links long, hub long")
    found = materialize(found, "vector-links")
    component = connected_components(found.select("id", "hub"), "vector-components").withColumnRenamed("node", "id")
    direct = found.groupBy("id").agg(F.sum("links").alias("links"))
    classes = (different.join(direct, "id", "left").join(component, "id", "left")
               .select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("times") - 1).alias("n_links"),
                       F.coalesce("component", "id").alias("component_id")).hint("rebalance"))
    lone = own.filter(~usable).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return (valid.join(classes, ["label", "vector"]).select("id", "n_links", "component_id").unionByName(lone)
            .select(F.col("id").alias(key), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept")))


def _linked(different: DataFrame, count: int, threshold: float) -> DataFrame:
    """Direct links and tile-wise groups of different vectors of one length."""
    sample = _unit(pa.array([r.vector for r in different.orderBy(F.xxhash64("id")).limit(SAMPLE).select("vector").collect()]))
    half, size = sample.shape[1] // 2, max(2, math.ceil(math.sqrt(count / CELL_ROWS)))
    first, second = fit_codebook(sample[:, :half], size), fit_codebook(sample[:, half:], size)
    visits = needed_visits(sample, first, second, threshold)
    placed = materialize(different.mapInArrow(_placed(first, second, visits), different.schema.simpleString()[7:-1] + ",cells array<int>"), "placed-vectors")
    seeking = placed.withColumn("cell", F.explode("cells"))
    kept = placed.withColumn("cell", F.col("cells")[0])
    tiles = (kept.groupBy("label", "cell").agg(F.count(F.lit(1)).alias("held"))
             .join(seeking.groupBy("label", "cell").agg(F.count(F.lit(1)).alias("sought")), ["label", "cell"])
             .select("label", "cell", F.ceil(F.col("held") / TILE_STORED).cast("int").alias("down"),
                     F.ceil(F.col("sought") / TILE_SEARCHING).cast("int").alias("across")).hint("rebalance"))
    own, other = F.pmod(F.hash("id"), F.col("down")), F.pmod(F.hash("id"), F.col("across"))
    laid = (kept.join(tiles, ["label", "cell"]).withColumn("stored", F.lit(True)).withColumn("y", own)
            .withColumn("x", F.explode(F.sequence(F.lit(0), F.col("across") - 1)))
            .unionByName(seeking.join(tiles, ["label", "cell"]).withColumn("stored", F.lit(False)).withColumn("x", other)
                         .withColumn("y", F.explode(F.sequence(F.lit(0), F.col("down") - 1)))))
    return (laid.select("label", "cell", "x", "y", "stored", "id", "times", "vector", "cells")
            .groupBy("label", "cell", "x", "y").applyInArrow(_tile(threshold), "id long, links long, hub long"))
