"""Remove passages that repeat an earlier passage, found by hashing every window of words.

Every fixed-length word window gets a Rabin-Karp hash.  Tasks drop windows that
they have already seen themselves and pack the rest by hash range; Spark shuffles
the packs, and each hash range finds its windows that occur more than once.  All
but the first occurrence are merged into maximal removal intervals per document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.llm import rolling
from salesmart.llm.text import blocks, utf8_view, word_bounds

#: Text bytes whose windows share one hash range; a range is sorted in one task and takes about ten times as much memory.
RANGE_BYTES = 8 << 20
#: Windows that a task gathers before it packs them.
PACK_WINDOWS = 1_000_000

_PACK = "range int, hashes binary, docs binary, counts binary, starts binary"


def _planes(values: np.ndarray, width: int) -> bytes:
    """The low `width` bytes of each value, byte by byte, which shuffles compress well."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def _from_planes(data: bytes, width: int) -> np.ndarray:
    low = np.frombuffer(data, np.uint8).reshape(width, -1)
    out = np.zeros((low.shape[1], 8), dtype=np.uint8)
    out[:, :width] = low.T
    return out.view("<u8").ravel()


def _pack(hashes: np.ndarray, docs: np.ndarray, starts: np.ndarray, ranges: int) -> pa.RecordBatch:
    """Pack windows by hash range; windows repeated within the pack travel without their hash, already decided."""
    order = np.lexsort((starts, docs, hashes)) if len(hashes) else np.zeros(0, np.int64)
    sorted_hashes = hashes[order]
    again = np.zeros(len(order), dtype=bool)
    again[1:] = sorted_hashes[1:] == sorted_hashes[:-1]
    # Rows that share a document key stand at the same place; neither is earlier.
    first = np.maximum.accumulate(np.where(again, 0, np.arange(len(order))))
    same_place = (docs[order] == docs[order[first]]) & (starts[order] == starts[order[first]])
    decided, open_ = order[again & ~same_place], order[~again]
    rows: dict[str, list] = {"range": [], "hashes": [], "docs": [], "counts": [], "starts": []}
    for part, known in ((open_, False), (decided, True)):
        part = np.sort(part)
        of = (docs[part] % ranges if known else hashes[part] >> np.uint64(8)) % ranges
        part, of = part[o := np.argsort(of, kind="stable")], of[o]
        for chunk in np.split(np.arange(len(part)), np.flatnonzero(np.diff(of)) + 1):
            if len(chunk):
                own = part[chunk]
                cuts = np.flatnonzero(np.diff(docs[own])) + 1
                edges = np.concatenate([[0], cuts, [len(own)]])
                rows["range"].append(int(of[chunk[0]]))
                # The range settles some bits already, so seven bytes of the hash are kept.
                rows["hashes"].append(b"" if known else _planes(hashes[own], 7))
                rows["docs"].append(_planes(docs[own][edges[:-1]].view(np.uint64), 8))
                rows["counts"].append(_planes(np.diff(edges), 4))
                rows["starts"].append(_planes(starts[own], 4))
    return pa.record_batch([pa.array(rows["range"], pa.int32()), *(pa.array(rows[k], pa.binary()) for k in ("hashes", "docs", "counts", "starts"))],
                           names=list(rows))


def _windows(length: int, ranges: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            keys = np.asarray(batch.column(0)).astype(np.int64)
            data, offsets = utf8_view(batch.column(1))
            for a, b in blocks(offsets):
                own, at = data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]
                first, last, before = word_bounds(own, at)
                words = rolling.span_hashes(rolling.prefix_sums(rolling.BYTE_VALUES[own]), first, last)
                hashes = rolling.window_hashes(rolling.prefix_sums(words), length)
                row = np.repeat(np.arange(b - a), np.diff(before))[:len(hashes)]
                start = np.arange(len(hashes)) - before[row]
                whole = np.arange(len(hashes)) + length <= before[row + 1]
                held.append((hashes[whole], keys[a:b][row[whole]], start[whole].astype(np.int32)))
                n += int(whole.sum())
                if n >= PACK_WINDOWS:
                    yield _pack(*(np.concatenate(x) for x in zip(*held)), ranges)
                    held, n = [], 0
        if n:
            yield _pack(*(np.concatenate(x) for x in zip(*held)), ranges)

    return run


def _repeats(table: pa.Table) -> pa.Table:
    """Of one hash range, the windows that also start earlier, one row each: their number follows the input, however many ranges there are."""
    hashes, docs, starts, settled = [], [], [], []
    for h, d, c, s in zip(*(table.column(k).to_pylist() for k in ("hashes", "docs", "counts", "starts"))):
        place = (np.repeat(_from_planes(d, 8).view(np.int64), _from_planes(c, 4).astype(np.int64)), _from_planes(s, 4).astype(np.int32))
        if h:
            hashes.append(_from_planes(h, 7))
            docs.append(place[0])
            starts.append(place[1])
        else:
            settled.append(place)
    if hashes:
        hashes, docs, starts = np.concatenate(hashes), np.concatenate(docs), np.concatenate(starts)
        order = np.argsort(hashes)
        same = np.diff(hashes[order]) == 0
        shared = np.zeros(len(order), dtype=bool)
        shared[1:] = same
        shared[:-1] |= same
        order = order[shared]
        order = order[np.lexsort((starts[order], docs[order], hashes[order]))]
        h, d, s = hashes[order], docs[order], starts[order]
        new = np.ones(len(h), dtype=bool)
        new[1:] = h[1:] != h[:-1]
        first = np.maximum.accumulate(np.where(new, np.arange(len(h)), 0)) if len(h) else np.zeros(0, np.int64)
        later = (d != d[first]) | (s != s[first])
        settled.append((d[later], s[later]))
    docs, starts = (np.concatenate(x) for x in zip(*settled))
    return pa.table({"key": pa.array(docs, pa.int64()), "start": pa.array(starts, pa.int32())})


def repeated_windows(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 20) -> DataFrame:
    """Return (key, starts): per document the word positions of windows that also start earlier.

    Earlier means a smaller key, or the same document at a smaller position.  Keys
    are integers; rows sharing a key count as one place and never remove each other.
    Documents without such windows are not returned.
    """
    spark = docs.sparkSession
    own = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).filter("key is not null and text is not null")
    size = own.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = max(8 * int(spark.conf.get("spark.sql.shuffle.partitions")), size // RANGE_BYTES)
    found = own.mapInArrow(_windows(length, ranges), _PACK).groupBy("range").applyInArrow(_repeats, "key long, start int")
    return found.groupBy("key").agg(F.collect_list("start").alias("starts"))


def covered(starts: np.ndarray, length: int, n: int) -> np.ndarray:
    """Which of n items lie in a window of `length` beginning at one of `starts`."""
    edges = np.bincount(starts, minlength=n + length + 1) - np.concatenate([np.zeros(length, np.int64), np.bincount(starts, minlength=n + 1)])
    return np.cumsum(edges)[:n] > 0


def _remover(length: int):
    @F.arrow_udf(T.StructType([T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType()),
                               T.StructField("n_spans", T.LongType()), T.StructField("text", T.StringType())]))
    def remove(texts: pa.Array, starts: pa.Array) -> pa.Array:
        rows = []
        for text, cut in zip(texts, starts):
            words = (text.as_py() or "").encode().split()
            if cut.is_valid and len(cut):
                gone = covered(np.asarray(cut.values), length, len(words))
                kept = [words[k] for k in np.flatnonzero(~gone)]
                rows.append((len(words), int(gone.sum()), int(np.count_nonzero(np.diff(gone, prepend=False) & gone)), b" ".join(kept).decode()))
            else:
                rows.append((len(words), 0, 0, b" ".join(words).decode()))
        columns = list(zip(*rows)) or [()] * 4
        return pa.StructArray.from_arrays([*(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.string())],
                                          names=["n_words", "n_removed", "n_spans", "text"])

    return remove


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 20) -> DataFrame:
    """Return (key, n_words, n_removed, n_spans, text) for every row: its words outside repeated windows, joined by one space.

    Windows are judged on the input, so removal never cascades.  A null or empty
    text has no words and an empty result.
    """
    cuts = repeated_windows(docs, key, text, length).withColumnRenamed("key", "_cut")
    own = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(cuts, F.col("key") == F.col("_cut"), "left")
    return (own.withColumn("kept", _remover(length).asNondeterministic()("text", "starts"))
            .select(F.col("key").alias(key), "kept.*"))
