"""SimHash near-duplicates found through an inverted index over fingerprint bytes.

Two 64-bit fingerprints that differ in at most d bits agree in at least 8 - d of
their 8 byte positions.  The index therefore posts every distinct fingerprint
under each choice of 8 - d positional bytes: any two fingerprints that reach the
guaranteed number of matching bytes meet in a posting list, all others never
become candidates, and the pairs of a list are verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.llm.components import connected_components
from salesmart.llm.text import LOWER_ASCII
from salesmart.session import materialize

#: Posting lists up to this length are compared in one task; longer ones are linked through shared midpoints.
LIST_LIMIT = 4096
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def fingerprint(text: bytes, shingle_words: int = 4, seed: int = 42) -> int:
    """64-bit SimHash: a bit is set if it is set in over half of the shingles' XXH64 hashes.

    Letters A-Z are lowered first.  Repeated shingles count each time, a text
    shorter than one shingle is one shingle, and a text without words gives zero.
    """
    words = text.translate(LOWER_ASCII).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends]
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[s:e - 1], seed) for s, e in zip(starts, ends[min(shingle_words, len(words)) - 1:])]
    octets = np.array(hashes, dtype=">u8").view(np.uint8).reshape(-1, 8)
    set_bits = np.concatenate([np.bincount(octets[:, k], minlength=256) @ _BYTE_BITS for k in range(8)])
    return int.from_bytes(np.packbits(2 * set_bits > len(hashes)).tobytes(), "big")


def add_fingerprints(df: DataFrame, text: str = "text", name: str = "fingerprint", shingle_words: int = 4) -> DataFrame:
    """Add the fingerprint of each text as a signed 64-bit integer; a null text has fingerprint zero."""

    @F.arrow_udf(T.LongType())
    def of(texts: pa.Array) -> pa.Array:
        found = [fingerprint((t or "").encode(), shingle_words) if (t := x.as_py()) is not None else 0 for x in texts]
        return pa.array(np.array(found, dtype=np.uint64).view(np.int64))

    return df.withColumn(name, of(F.col(text)))


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _link_lists(max_distance: int):
    """Turn posting lists into few links that join exactly the fingerprints within reach of each other."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(0)
            values = np.asarray(lists.flatten()).view(np.uint64)
            ends = np.cumsum(np.asarray(pa.compute.list_value_length(lists), dtype=np.int64))
            starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
            pairs = starts[ends - starts == 2]
            near = pairs[np.bitwise_count(values[pairs] ^ values[pairs + 1]) <= max_distance]
            left, right = [values[near]], [values[near + 1]]
            for s, e in zip(starts, ends):
                if e - s < 3:
                    continue
                group, waiting = values[s:e], np.ones(e - s, dtype=bool)
                while waiting.any():  # grow one component after another
                    frontier = [int(np.argmax(waiting))]
                    waiting[frontier[0]] = False
                    while frontier:
                        at = frontier.pop()
                        reached = np.flatnonzero(waiting & (np.bitwise_count(group ^ group[at]) <= max_distance))
                        waiting[reached] = False
                        frontier.extend(reached.tolist())
                        left.append(np.full(len(reached), group[at]))
                        right.append(group[reached])
            yield pa.record_batch([pa.array(np.concatenate(x).view(np.int64)) for x in (left, right)], names=["a", "b"])

    return run


def _midpoint_links(prints: DataFrame, max_distance: int) -> DataFrame:
    """Links among fingerprints of very long lists, without comparing them pair by pair.

    Two fingerprints are at most d bits apart exactly if some value lies within
    floor(d/2) flips of one and d - floor(d/2) flips of the other.  Every
    fingerprint names all values in its reach, and those that meet at a value
    are linked to its least close member, so the work is linear in the members.
    """
    near, far = max_distance // 2, max_distance - max_distance // 2
    flips = [(n, sum(1 << b for b in bits)) for n in range(far + 1) for bits in combinations(range(64), n)]
    count, masks = np.array([n for n, _ in flips]), np.array([m for _, m in flips], dtype=np.uint64)

    def reach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.asarray(batch.column(0)).view(np.uint64)
            for at in range(0, len(values), 256):
                part = values[at:at + 256]
                yield pa.record_batch([
                    pa.array((part[:, None] ^ masks).ravel().view(np.int64)),
                    pa.array(np.repeat(part, len(masks)).view(np.int64)),
                    pa.array(np.tile(count <= near, len(part)))], names=["middle", "a", "close"])

    reached = prints.mapInArrow(reach, "middle long, a long, close boolean")
    hubs = (reached.groupBy("middle").agg(F.min(F.when(F.col("close"), F.col("a"))).alias("b"), F.count(F.lit(1)).alias("n"))
            .filter("n > 1 and b is not null").select("middle", "b").hint("rebalance"))
    return reached.join(hubs, "middle").filter("a != b").select("a", "b").distinct()


def link_fingerprints(prints: DataFrame, max_distance: int = 4) -> DataFrame:
    """Return (fingerprint, component): the least fingerprint reachable in steps of at most `max_distance` bits.

    `prints` has one column of signed 64-bit fingerprints.  Only distinct values
    are compared.  Fingerprints without a link are not returned.
    """
    if not 0 < max_distance < 8:
        raise ValueError("max_distance must be between 1 and 7")
    name = prints.columns[0]
    distinct = materialize(prints.select(F.col(name).alias("print")).filter("print is not null").distinct(), "fingerprints")
    masks = F.array(*(F.lit(_signed(sum(0xFF << 8 * k for k in c))) for c in combinations(range(8), 8 - max_distance)))
    # Each short row becomes many, so the rows are dealt over all tasks first.
    distinct = distinct.repartition(int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions")), "print")
    posted = distinct.select("print", F.posexplode(masks).alias("choice", "mask")).select("print", F.col("choice").cast("short").alias("choice"))
    # A list is named by its choice and a hash of the chosen bytes, worked out where needed: shuffled rows stay short.
    chosen = F.hash(F.col("print").bitwiseAND(masks[F.col("choice")])).cast("long").bitwiseAND(F.lit(0xFFFFFFFF))
    list_key = F.shiftleft(F.col("choice").cast("long"), 32).bitwiseOR(chosen)
    lengths = materialize(posted.groupBy(list_key.alias("key")).agg(F.count(F.lit(1)).alias("n")).filter("n > 1"), "postings")
    met = posted.join(lengths, list_key == F.col("key"))
    lists = met.filter(F.col("n") <= LIST_LIMIT).groupBy("key").agg(F.collect_list("print").alias("prints")).select("prints")
    links = lists.mapInArrow(_link_lists(max_distance), "a long, b long")
    crowded = lengths.filter(F.col("n") > LIST_LIMIT)
    if not crowded.isEmpty():
        links = links.unionByName(_midpoint_links(posted.join(crowded, list_key == F.col("key")).select("print").distinct(), max_distance))
    return connected_components(links, "fingerprint-links").withColumnRenamed("node", "fingerprint")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 4,
                    max_distance: int = 4) -> DataFrame:
    """Group documents whose fingerprints link at `max_distance` or fewer differing bits.

    Returns (key, fingerprint, component_id): the fingerprint as a signed integer
    and the least key reachable through links, the document itself included.
    Texts without words all have fingerprint zero and link like any other.
    Repeated rows give repeated results; other columns are ignored.
    """
    printed = materialize(add_fingerprints(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), "text",
                                           "fingerprint", shingle_words).select("key", "fingerprint"), "simhash")
    component = link_fingerprints(printed.select("fingerprint"), max_distance)
    first = printed.groupBy("fingerprint").agg(F.min("key").alias("first"))
    classes = first.join(component, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    least = classes.groupBy("component").agg(F.min("first").alias("component_id")).hint("rebalance")
    classes = classes.join(least, "component").select("fingerprint", "component_id").hint("rebalance")
    return printed.join(classes, "fingerprint").select(F.col("key").alias(key), "fingerprint", "component_id")
