"""Remove passages that occur anywhere else, to the byte, with suffix arrays built over candidate text only.

1. Every window of `length` bytes is assigned to its anchor, the piece of ANCHOR
   bytes in it with the least hash.  Equal windows have equal anchors, and windows
   that follow each other mostly share one, so they travel as one segment.
2. Spark counts equal segments.  A segment that occurs twice is repeated whole.
   Only anchors with several different segments need a closer look, once for each
   different segment.
3. Those segments are cut into blocks aligned to their anchor.  A suffix array over
   the blocks gives each one's longest repeat, which settles all windows but those
   that begin or end inside a block where copies part; these are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.llm import rolling
from salesmart.llm.suffixes import common_prefixes, suffix_array
from salesmart.llm.text import blocks, utf8_view
from salesmart.session import materialize

ANCHOR = 64
BLOCK = 40
#: Anchors with more different segments than this are divided by longer anchors.
CROWD = 16
#: Bytes of segments that one suffix array covers.
BAG_BYTES = 2 << 20
_PLACE_BITS = np.uint64(31)

_SEGMENT = "anchor long, segment long, key long, at int, n int, off int"


def _least_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every `width` consecutive values, from running minima inside fixed chunks."""
    n = len(values) - width + 1
    if n <= 0:
        return values[:0]
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    padded[:len(values)] = values
    chunks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(chunks, axis=1).ravel()
    behind = np.minimum.accumulate(chunks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


def _segments(length: int):
    """Cut the windows of each text into runs that share an anchor."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.asarray(batch.column(0)).astype(np.int64)
            data, offsets = utf8_view(batch.column(1))
            for a, b in blocks(offsets):
                own, edges = data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]
                if len(own) < length:
                    continue
                sums = rolling.prefix_sums(rolling.BYTE_VALUES[own])
                pieces = rolling.window_hashes(sums, ANCHOR)
                # The place in the low bits lets the leftmost of equal pieces win.
                ranked = (pieces >> _PLACE_BITS << _PLACE_BITS) | np.arange(len(pieces), dtype=np.uint64)
                least = _least_in_windows(ranked, length - ANCHOR + 1)
                row = np.repeat(np.arange(b - a), np.diff(edges))[:len(least)]
                whole = np.arange(len(least)) + length <= edges[row + 1]
                new = np.ones(len(least), dtype=bool)
                new[1:] = (least[1:] != least[:-1]) | (row[1:] != row[:-1])
                first = np.flatnonzero(new & whole)
                stops = np.flatnonzero(np.concatenate([new[1:] | ~whole[1:], [True]]) & whole) + 1
                place = (least[first] & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))).astype(np.int64)
                yield pa.record_batch([
                    pa.array(pieces[place].view(np.int64)),
                    pa.array(rolling.span_hashes(sums, first, stops + length - 1).view(np.int64)),
                    pa.array(keys[a:b][row[first]]), pa.array((first - edges[row[first]]).astype(np.int32)),
                    pa.array((stops - first).astype(np.int32)), pa.array((place - first).astype(np.int32))],
                    names=["anchor", "segment", "key", "at", "n", "off"])

    return run


def _cut_out(length: int):
    """Read the bytes of the wanted segments out of their text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8_view(batch.column(0))
            wanted = batch.column(1)
            row = np.repeat(np.arange(len(wanted)), np.asarray(pa.compute.list_value_length(wanted)))
            fields = wanted.flatten()
            at, n = np.asarray(fields.field("at")), np.asarray(fields.field("n"))
            begin = offsets[row] + at
            pieces = [data[s:e].tobytes() for s, e in zip(begin, begin + n + length - 1)]
            yield pa.record_batch([*(fields.field(k) for k in ("anchor", "key", "at", "off", "once", "crowded")), pa.array(pieces, pa.binary())],
                                  names=["anchor", "key", "at", "off", "once", "crowded", "piece"])

    return run


def repeated_starts(pieces: list[bytes], offs: list[int], length: int) -> list[np.ndarray]:
    """For each piece, which of its windows also occur in another piece.

    Pieces are different segments; two of them can only share windows that stand
    at the same distance from their anchors, which begin at `offs`.
    """
    joined = np.frombuffer(b"".join(pieces), np.uint8)
    sizes = np.array([len(p) for p in pieces])
    base = np.concatenate([[0], np.cumsum(sizes)])
    sums = rolling.prefix_sums(rolling.BYTE_VALUES[joined])
    lead = np.array(offs) % BLOCK
    count = (sizes - lead) // BLOCK
    piece = np.repeat(np.arange(len(pieces)), count)
    nth = np.arange(len(piece)) - np.repeat(np.cumsum(count) - count, count)
    begin = base[piece] + lead[piece] + nth * BLOCK
    # Blocks become numbers; after each piece comes a number of its own, and the last is the least.
    number = np.unique(rolling.span_hashes(sums, begin, begin + BLOCK), return_inverse=True)[1] + len(pieces)
    slot = np.arange(len(piece)) + piece
    text = np.zeros(len(piece) + len(pieces), dtype=np.int64)
    text[slot] = number
    text[np.cumsum(count + 1) - 1] = np.arange(len(pieces))[::-1]
    values = text.tolist()
    order = suffix_array(values)
    common = np.array([*common_prefixes(values, order), 0])
    order = np.array(order)
    longest = np.zeros(len(text), dtype=np.int64)
    longest[order] = np.maximum(common[:-1], common[1:])
    longest = longest[slot]

    repeated = np.zeros(len(joined) + 1, dtype=np.int64)
    span = longest * BLOCK - length
    settled = np.flatnonzero(span >= 0)
    np.add.at(repeated, begin[settled], 1)
    np.add.at(repeated, begin[settled] + span[settled] + 1, -1)
    repeated = np.cumsum(repeated)[:-1] > 0

    # Windows with only `inner` whole blocks can begin in the block before and end in the one after.
    inner = (length - BLOCK + 1) // BLOCK
    alike = np.zeros(len(text), dtype=np.int64)
    alike[order] = np.cumsum(common[:-1] < inner)
    alike = alike[slot]
    near = np.flatnonzero(longest >= inner)
    start = begin[near][:, None] - np.arange(1, BLOCK)
    inside = (start >= base[piece[near]][:, None]) & (start + length <= base[piece[near] + 1][:, None])
    unsettled = (inside & ~repeated[np.where(inside, start, 0)]).any(axis=1)
    open_ = np.isin(alike[near], alike[near][unsettled])
    start = start[open_][inside[open_]]
    _, which, times = np.unique(rolling.span_hashes(sums, start, start + length), return_inverse=True, return_counts=True)
    repeated[start[times[which] > 1]] = True
    return [repeated[base[k]:base[k + 1] - length + 1] for k in range(len(pieces))]


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last index of each run of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]]).astype(np.int8)))
    return edges[::2], edges[1::2] - 1


def _compare(length: int):
    """Compare the segments of each anchor; rows arrive sorted by anchor."""

    def spans(rows: list[tuple]) -> pa.RecordBatch:
        keys, starts, ends = [], [], []
        found = repeated_starts([r[5] for r in rows], [r[3] for r in rows], length)
        for (_, key, at, _, once, _), flags in zip(rows, found):
            if once and flags.any():
                first, last = _runs(flags)
                keys.extend([key] * len(first))
                starts.extend((first + at).tolist())
                ends.extend((last + at + length).tolist())
        return pa.record_batch([pa.array(keys, pa.int64()), pa.array(starts, pa.int32()), pa.array(ends, pa.int32())], names=["key", "start", "end"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for row in zip(*(batch.column(k).to_pylist() for k in ("anchor", "key", "at", "off", "once", "piece"))):
                if size >= BAG_BYTES and row[0] != held[-1][0]:
                    yield spans(held)
                    held, size = [], 0
                held.append(row)
                size += len(row[5])
        if held:
            yield spans(held)

    return run


def _halves(length: int):
    """Divide segments in two, the windows that reach far before their anchor and the others, each with a longer anchor.

    Windows have `length` bytes and an anchor of `size`, so the others hold `spare` bytes
    beside it: at least `before` of them on its left, or the rest on its right.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple] = []
            for key, at, off, size, once, piece in zip(*(batch.column(k).to_pylist() for k in ("key", "at", "off", "size", "once", "piece"))):
                sums = rolling.prefix_sums(rolling.BYTE_VALUES[np.frombuffer(piece, np.uint8)])
                last, spare = len(piece) - length, length - size
                before = (spare + 1) // 2
                for first, end, begin, long in ((0, min(off - before, last), off - before, size + before),
                                                (max(0, off - before + 1), last, off, length - before + 1)):
                    if first <= end:
                        hashes = rolling.span_hashes(sums, np.array([begin, first]), np.array([begin + long, end + length])).view(np.int64)
                        out.append((*hashes.tolist(), key, at + first, begin - first, long, once, piece[first:end + length]))
            columns = list(zip(*out)) or [()] * 8
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.bool_(), pa.binary())
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names=["anchor", "segment", "key", "at", "off", "size", "once", "piece"])

    return run


def _several_kinds(different: DataFrame) -> DataFrame:
    """Different segments whose anchor has others too; `crowded` tells whether these are many."""
    kinds = different.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds")).filter("kinds > 1").hint("rebalance")
    return different.join(kinds, "anchor").withColumn("crowded", F.col("kinds") > CROWD)


def repeated_spans(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 400) -> DataFrame:
    """Return (key, start, end): byte spans made of windows of `length` bytes that also start anywhere else.

    Keys are unique integers.  Spans of one document can overlap and touch.
    """
    if length < ANCHOR + 2 * BLOCK:
        raise ValueError(f"length must be at least {ANCHOR + 2 * BLOCK}")
    own = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).filter(F.octet_length("text") >= length)
    placed = materialize(own.mapInArrow(_segments(length), _SEGMENT), "segments")
    different = materialize(placed.groupBy("anchor", "segment").agg(
        F.count(F.lit(1)).alias("times"), F.min(F.struct("key", "at", "n", "off")).alias("one")), "different-segments")
    copied = different.filter("times > 1").select("anchor", "segment")
    spans = [placed.join(copied, ["anchor", "segment"]).select("key", F.col("at").alias("start"), (F.col("at") + F.col("n") + length - 1).alias("end"))]

    wanted = (_several_kinds(different)
              .select("one.key", F.struct("anchor", "one.key", "one.at", "one.n", "one.off", (F.col("times") == 1).alias("once"), "crowded").alias("want"))
              .groupBy("key").agg(F.collect_list("want").alias("wanted")))
    pieces = materialize(own.join(wanted, "key").select("text", "wanted").mapInArrow(
        _cut_out(length), "anchor long, key long, at int, off int, once boolean, crowded boolean, piece binary"), "pieces").withColumn("size", F.lit(ANCHOR))
    while True:
        spans.append(pieces.filter("not crowded").repartition("anchor").sortWithinPartitions("anchor")
                     .mapInArrow(_compare(length), "key long, start int, end int"))
        crowded = pieces.filter("crowded")
        # Anchors grow until they fill their windows, and then have one segment each.
        if crowded.isEmpty():
            return reduce(DataFrame.unionByName, spans)
        halves = materialize(crowded.mapInArrow(
            _halves(length), "anchor long, segment long, key long, at int, off int, size int, once boolean, piece binary"), "halves")
        different = materialize(halves.groupBy("anchor", "segment").agg(
            F.count(F.lit(1)).alias("times"), F.min(F.struct("key", "at", "off", "size", "once", "piece")).alias("one")), "different-halves")
        copied = different.filter("times > 1").select("anchor", "segment")
        spans.append(halves.filter("once").join(copied, ["anchor", "segment"])
                     .select("key", F.col("at").alias("start"), (F.col("at") + F.octet_length("piece")).alias("end")))
        pieces = _several_kinds(different).select("anchor", "one.key", "one.at", "one.off", "one.size", "one.piece", "crowded",
                                                  (F.col("one.once") & (F.col("times") == 1)).alias("once"))
        pieces = materialize(pieces, "longer-anchors")


def whole_characters(data: bytes, start: int, end: int) -> tuple[int, int]:
    """Widen a span so that it neither begins nor ends inside a UTF-8 character."""
    while start > 0 and data[start] & 0xC0 == 0x80:
        start -= 1
    while end < len(data) and data[end] & 0xC0 == 0x80:
        end += 1
    return start, end


def _without(widen: bool):
    @F.arrow_udf(T.StructType([T.StructField("n_bytes", T.LongType()), T.StructField("n_removed", T.LongType()),
                               T.StructField("n_spans", T.LongType()), T.StructField("kept", T.BinaryType())]))
    def run(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = []
        for text, cut in zip(texts, spans):
            data = (text.as_py() or "").encode()
            gone, at, kept, n_spans = 0, 0, [], 0
            if cut.is_valid and len(cut):
                starts, ends = np.asarray(cut.values.field("start")), np.asarray(cut.values.field("end"))
                order = np.argsort(starts, kind="stable")
                starts, ends = starts[order], np.maximum.accumulate(ends[order])
                fresh = np.concatenate([[True], starts[1:] > ends[:-1]])
                for s, e in zip(starts[fresh].tolist(), ends[np.concatenate([fresh[1:], [True]])].tolist()):
                    s, e = whole_characters(data, s, e) if widen else (s, e)
                    kept.append(data[at:s])
                    gone, at, n_spans = gone + e - max(s, at), e, n_spans + 1
            rows.append((len(data), gone, n_spans, b"".join([*kept, data[at:]]) if at else data))
        columns = list(zip(*rows)) or [()] * 4
        return pa.StructArray.from_arrays([*(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.binary())],
                                          names=["n_bytes", "n_removed", "n_spans", "kept"])

    return run.asNondeterministic()


def attach_cleaned(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 400, name: str = "cleaned",
                   widen: bool = False) -> DataFrame:
    """Add one struct column (n_bytes, n_removed, n_spans, kept) to the rows of `docs`.

    `kept` holds the bytes outside repeated passages.  A removal can begin or end
    inside a character; with `widen` it takes the whole character, so that `kept`
    is valid text.  A null text counts as empty.
    """
    spans = (repeated_spans(docs, key, text, length).groupBy("key").agg(F.collect_list(F.struct("start", "end")).alias("_spans"))
             .select(F.struct(F.col("key").alias("key"), F.col("_spans").alias("spans")).alias("_cut")))
    return (docs.join(spans, F.col(key) == F.col("_cut.key"), "left")
            .withColumn(name, _without(widen)(F.col(text), F.col("_cut.spans"))).drop("_cut"))
