"""Prefix trie of conversations: which beginnings are shared, by how many, and what sharing them saves.

1. Every turn becomes a digest of its role and text, and every conversation a path
   of such digests.  Equal paths are combined first, so copies travel as one row.
2. The paths are dealt to shards between splitters, in order.  A node whose members
   lie in several shards must be a prefix of a splitter; the trie of the splitters'
   prefixes, the skeleton, is sent to all tasks.
3. Each shard finishes all nodes outside the skeleton in one pass over its sorted
   paths, and gives partial figures for the others.  These are added up by Spark, and
   one last pass over the skeleton, which has few nodes, adds what lies between them.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.session import materialize

#: Bytes of one turn's digest.
STEP = 16
#: Conversation numbers that are listed in one row, at most.
LISTED = 1 << 16
#: Turns of a path that a splitter keeps; more would only make the skeleton larger.
SPLITTER_TURNS = 256
#: Paths that are looked at for each splitter.
_LOOKED_AT = 16
_WORD = r"[^\x20\x09-\x0D]+"
_FIGURES = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
_NODES = f"node binary, parent binary, words long, {_FIGURES}"


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None, key: str = "conv_id", order: str = "turn",
                       role: str = "role", text: str = "text") -> DataFrame:
    """Return (key, path, words) for every conversation: the joined digests of its turns, and the words in each turn.

    Turns follow `order`, null first; equal values are ordered by the turns' digests.  A null
    role or text counts as empty, and turns without a key belong to no conversation.
    `conversations` lists keys that shall have a row even if they have no turn.
    """
    role, text = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    digest = F.substring(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256), 1, 2 * STEP)
    steps = turns.filter(F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("key"), F.struct(F.col(order).alias("at"), digest.alias("digest"), F.regexp_count(text, F.lit(_WORD)).cast("long").alias("words")).alias("step"))
    if conversations is not None:
        steps = steps.unionByName(conversations.filter(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("key")), allowMissingColumns=True)
    return (steps.groupBy("key").agg(F.sort_array(F.collect_list("step")).alias("steps"))
            .select("key", F.unhex(F.array_join("steps.digest", "")).alias("path"), F.col("steps.words").alias("words")))


def _prefixes(path: bytes) -> Iterator[bytes]:
    return (path[:n] for n in range(0, len(path) + 1, STEP))


def _shared(a: bytes, b: bytes) -> int:
    """Length of the common prefix of two paths, in whole steps."""
    n = 0
    while n < len(a) and n < len(b) and a[n:n + STEP] == b[n:n + STEP]:
        n += STEP
    return n


class _Node:
    """An open node: a beginning, `size` bytes long, of the latest path.  Its figures cover what has been seen of its subtree."""

    __slots__ = ("size", "words", "shared", "least", "n", "children", "leaves", "saved", "ends", "rows")

    def __init__(self, size: int, words: int, shared: bool):
        self.size, self.words, self.shared = size, words, shared
        self.least, self.n, self.children, self.leaves, self.saved = None, 0, 0, 0, 0
        self.ends, self.rows = None, []

    def meet(self, least: int, n: int) -> None:
        self.least = least if self.least is None else min(self.least, least)
        self.n += n


def _batch(rows: list[list], fields: list[str]) -> pa.RecordBatch:
    kinds = {"node": pa.binary(), "parent": pa.binary(), "ends_sha256": pa.string()}
    columns = list(zip(*rows)) or [()] * len(fields)
    return pa.record_batch([pa.array(c, kinds.get(f, pa.int64())) for c, f in zip(columns, fields)], names=fields)


_FIELDS = [f.split()[0] for f in _NODES.split(", ")]
_NOTHING = hashlib.sha256().hexdigest()


def _shard(skeleton: frozenset[bytes]):
    """Finish the nodes outside the skeleton; rows arrive sorted by path, then by the numbers they list."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stack: list[_Node] = []
        done: list[list] = []
        latest = b""

        def close() -> None:
            node = stack.pop()
            above = stack[-1] if stack else None
            ends = node.ends.hexdigest() if node.ends else None
            if node.shared:
                done.append([latest[:node.size], None, node.words, node.least, node.size // STEP, None, node.n, node.children, node.leaves, node.saved, ends])
            else:
                node.leaves += not node.children
                node.saved += (node.n - 1) * node.words
                for row in node.rows:
                    row[5] = node.least
                done.extend(node.rows)
                row = [None, None, None, node.least, node.size // STEP, None, node.n, node.children, node.leaves, node.saved, ends or _NOTHING]
                above.children += 1
                if above.shared:  # its conv_id is not known yet
                    row[1] = latest[:above.size]
                    done.append(row)
                else:
                    above.rows.append(row)
            if above:
                above.meet(node.least, node.n)
                above.leaves += node.leaves
                above.saved += node.saved

        for batch in batches:
            for path, words, least, n, listed in zip(*(batch.column(k).to_pylist() for k in ("path", "words", "least", "n", "listed"))):
                if not stack:
                    stack.append(_Node(0, 0, True))
                if path != latest:
                    common = _shared(latest, path)
                    while stack[-1].size > common:
                        close()
                    latest = path
                    for k in range(common + STEP, len(path) + 1, STEP):
                        stack.append(_Node(k, words[k // STEP - 1], stack[-1].shared and path[:k] in skeleton))
                top = stack[-1]
                top.meet(least, n)
                if top.ends:
                    top.ends.update(b",")
                else:
                    top.ends = hashlib.sha256()
                top.ends.update(listed.encode())
            if len(done) > 10_000:
                yield _batch(done, _FIELDS)
                done.clear()
        while stack:
            close()
        yield _batch(done, _FIELDS)

    return run


def _join_skeleton(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Complete the skeleton's nodes, which arrive sorted by path with the sums of all shards."""
    stack: list[list] = []
    done: list[list] = []
    at = {f: k for k, f in enumerate(_FIELDS)}

    def close() -> None:
        row = stack.pop()
        leaves, saved = int(not row[at["n_children"]]), (row[at["n_convs"]] - 1) * row[at["words"]]
        # Figures of finished subtrees are in all nodes above already; those of the skeleton's own nodes are handed up.
        row[at["n_leaves"]] += row[-2] + leaves
        row[at["saved_tokens"]] += row[-1] + saved
        if stack:
            stack[-1][-2] += row[-2] + leaves
            stack[-1][-1] += row[-1] + saved
        done.append(row[:-2])

    for batch in batches:
        for values in zip(*(batch.column(f).to_pylist() for f in _FIELDS)):
            row = [*values, 0, 0]
            while stack and not row[0].startswith(stack[-1][0]):
                close()
            if stack:
                stack[-1][at["n_children"]] += 1
                row[at["parent_conv_id"]] = stack[-1][at["conv_id"]]
            row[at["ends_sha256"]] = row[at["ends_sha256"]] or _NOTHING
            stack.append(row)
    while stack:
        close()
    yield _batch(done, _FIELDS)


def prefix_nodes(paths: DataFrame) -> DataFrame:
    """Return one row per node of the trie over `conversation_paths`.

    conv_id is the least key among the conversations that begin with the node's turns
    (its members), depth the number of these turns and parent_conv_id the parent's
    conv_id (null for the root).  n_convs counts members, n_children the nodes right
    below, n_leaves the childless nodes of the subtree, the node itself included.
    saved_tokens adds up, over the subtree, the words of a node's last turn for every
    member but one.  ends_sha256 is the SHA-256 of the comma-joined keys, ascending, of
    the members that end at the node.  Keys are unique; no conversations give no rows.

    A task holds one conversation's digests, or a finished subtree of its shard, but
    never all members of a node.
    """
    spark = paths.sparkSession
    ends = materialize(
        paths.groupBy("path", F.floor(F.col("key") / LISTED).alias("part"))
        .agg(F.any_value("words").alias("words"), F.min("key").alias("least"), F.count(F.lit(1)).alias("n"),
             F.array_join(F.sort_array(F.collect_list("key")), ",").alias("listed")), "conversation-ends")

    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # A fixed choice of rows, so that a repeated task finds the same splitters.
    looked_at = sorted({bytes(r.path) for r in ends.orderBy(F.xxhash64("path", "part"), "path", "part").limit(_LOOKED_AT * shards)
                        .select(F.substring("path", 1, SPLITTER_TURNS * STEP).alias("path")).collect()})
    splitters = sorted({looked_at[k * len(looked_at) // shards] for k in range(1, shards)} if looked_at else [])
    skeleton = frozenset([b"", *(p for s in splitters for p in _prefixes(s))])

    @F.arrow_udf(T.IntegerType())
    def shard(path: pa.Array) -> pa.Array:
        return pa.array([bisect_right(splitters, p) for p in path.to_pylist()], pa.int32())

    nodes = materialize(ends.withColumn("shard", shard("path")).repartitionById(shards, "shard").sortWithinPartitions("path", "part")
                        .select("path", "words", "least", "n", "listed").mapInArrow(_shard(skeleton), _NODES), "trie-nodes")
    sums = (nodes.filter("node is not null").groupBy("node")
            .agg(F.lit(None).cast("binary").alias("parent"), F.any_value("words").alias("words"), F.min("conv_id").alias("conv_id"),
                 F.any_value("depth").alias("depth"), F.lit(None).cast("long").alias("parent_conv_id"),
                 *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")), F.max("ends_sha256").alias("ends_sha256")))
    top = materialize(sums.coalesce(1).sortWithinPartitions("node").mapInArrow(_join_skeleton, _NODES), "trie-skeleton")
    figures = [f.split()[0] for f in _FIGURES.split(", ")]
    least = top.select(F.col("node").alias("parent"), F.col("conv_id").alias("_above"))
    rest = (nodes.filter("node is null").join(least, "parent", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "_above")))
    return rest.select(*figures).unionByName(top.select(*figures))
