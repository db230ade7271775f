"""SentencePiece encoding and decoding as shortest paths through a weighted transducer.

A model compiles into three parts.  The normaliser turns spaces into the mark
U+2581 and puts one before the text.  The lexicon has an arc for every piece, and
byte fallback gives characters without a piece an arc that spells their bytes.
Composed with a text these form a lattice whose least-cost path is the encoding:

* unigram models weigh a piece by its negative log probability;
* merge (BPE) models weigh all pieces alike, and a filter closes every arc whose
  piece would have been merged with part of the one before, so that one path is left.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator
from functools import cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.llm.rolling import mixed, power_tables

SPACE = "▁"
#: Different words, and pairs of pieces, that a worker process remembers.
REMEMBERED = 100_000
#: Longer stretches without a space are solved one by one, shorter ones together.
SHORT = 48
_SLOTS = 1 << 21
_ROWS = 500
_NORMAL, _UNKNOWN, _CONTROL, _USER, _UNUSED, _BYTE = 1, 2, 3, 4, 5, 6


_POWERS = power_tables(SHORT)


def _hash_of(text: str) -> int:
    points = np.array([ord(c) + 1 for c in text], dtype=np.uint64)
    return int(mixed((points * power_tables(len(text))[0][:len(text)]).sum(dtype=np.uint64, keepdims=True))[0])


class _Places(dict):
    """Gives each new key the next number."""

    def __missing__(self, key: str) -> int:
        self[key] = place = len(self)
        return place


class Transducer:
    """A compiled model.  `encode` gives piece numbers, `decode` the normalised text they stand for."""

    def __init__(self, model: bytes):
        from sentencepiece import sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        rules = proto.normalizer_spec
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or proto.trainer_spec.treat_whitespace_as_suffix:
            raise ValueError("only models whose normaliser marks spaces and nothing else are supported")
        if any(p.type == _USER for p in proto.pieces):
            raise ValueError("models with user-defined pieces are not supported")
        self.prefix = SPACE if rules.add_dummy_prefix else ""
        self.merges = proto.trainer_spec.model_type == 2
        self.score = {p.piece: p.score for p in proto.pieces if p.type == _NORMAL}
        self.number = {p.piece: k for k, p in enumerate(proto.pieces) if p.type == _NORMAL}
        self.octet = {int(p.piece[1:-1], 16): k for k, p in enumerate(proto.pieces) if p.type == _BYTE}
        self.unknown = next(k for k, p in enumerate(proto.pieces) if p.type == _UNKNOWN)
        self.spelling = [bytes([int(p.piece[1:-1], 16)]) if p.type == _BYTE else p.piece.replace(SPACE, " ").encode() if p.type == _NORMAL
                         else b" \xe2\x81\x87 " if p.type == _UNKNOWN else b"" for p in proto.pieces]
        self.spellings = pa.array(self.spelling, pa.large_binary())
        self.longest = max(map(len, self.number), default=1)
        #: An unknown character costs more than any piece.
        self.fallback = 10 - min(self.score.values(), default=0)
        # Text falls apart where no piece can reach across: before spaces, and around characters that no longer piece has.
        joined = [p for p in self.number if len(p) > 1]
        whole = any(SPACE in p.lstrip(SPACE) for p in joined)
        alone = "" if any("\n" in p for p in joined) else "\n"
        self.units = re.compile(r"(?s).+" if whole else rf"{alone or '(?!)'}|{SPACE}*[^{SPACE}{alone}]+|{SPACE}+")
        self.open: dict[tuple[str, str], bool] = {}
        self._forget()
        # For whole arrays: piece numbers and costs by hash, and the filter's latest answers by slot.
        self.names = list(self.number)
        order = np.argsort(hashes := np.array([_hash_of(p) for p in self.names], dtype=np.uint64))
        self.hashes = np.append(hashes[order], np.uint64(2**64 - 1))
        self.place = np.append(order, -1)
        self.weights = np.array([0.0 if self.merges else -self.score[p] for p in self.names])
        self.numbers = np.array([self.number[p] for p in self.names])
        self.first = np.searchsorted(self.hashes, np.arange(1 << 18, dtype=np.uint64) << np.uint64(46)).astype(np.int32)
        self.depth = int(np.diff(self.first, append=len(order)).max())
        # A search may look past its last candidate.
        self.hashes = np.append(self.hashes, np.full(self.depth, 2**64 - 1, dtype=np.uint64))
        self.slot_pair, self.slot_open = np.full(_SLOTS, -1, dtype=np.int64), np.zeros(_SLOTS, dtype=bool)

    def merged(self, text: str) -> list[str]:
        """Join the adjacent parts that form the best piece, the leftmost first, until none do."""
        parts = list(text)
        while len(parts) > 1:
            best, at = -math.inf, -1
            for k in range(len(parts) - 1):
                score = self.score.get(parts[k] + parts[k + 1])
                if score is not None and score > best:
                    best, at = score, k
            if at < 0:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def follows(self, before: str, piece: str) -> bool:
        """Whether the filter lets `piece` stand after `before`."""
        pair = before, piece
        found = self.open.get(pair)
        if found is None:
            if len(self.open) >= REMEMBERED:
                self.open.clear()
            found = self.open[pair] = self.merged(before + piece) == ([before, piece] if before else [piece])
        return found

    def path(self, text: str) -> tuple[int, ...]:
        """Numbers along the least-cost path through the lattice of one stretch of normalised text."""
        n = len(text)
        cost = [0.0] + [math.inf] * n
        last = [""] * (n + 1)
        for end in range(1, n + 1):
            for start in range(max(0, end - self.longest), end):
                piece = text[start:end]
                if piece in self.number:
                    if self.merges:
                        if cost[start] < math.inf and self.follows(last[start] if last[start] in self.number else "", piece):
                            cost[end], last[end] = 0.0, piece
                            break
                    elif (through := cost[start] - self.score[piece]) < cost[end]:
                        cost[end], last[end] = through, piece
                elif start == end - 1 and (through := cost[start] + self.fallback) < cost[end]:
                    cost[end], last[end] = 0.0 if self.merges else through, piece
        numbers: list[int] = []
        while n:
            piece = last[n]
            if piece in self.number:
                numbers.append(self.number[piece])
            else:
                numbers.extend(reversed(self.spell(piece)))
            n -= len(piece)
        return tuple(reversed(numbers))

    def rest(self) -> None:
        """Give back the memory that past texts took."""
        self._forget()
        self.open = {}

    def _forget(self) -> None:
        self.known = _Places()
        self.begins, self.counts, self.values = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int32)

    def _find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which hashes belong to pieces, and the place of these pieces in `names`."""
        at = self.first[(hashes >> np.uint64(46)).astype(np.int32)]
        hits = [np.flatnonzero(self.hashes[at + k] == hashes) for k in range(self.depth)]
        return np.concatenate(hits), np.concatenate([self.place[at[hit] + k] for k, hit in enumerate(hits)])

    def _may_follow(self, before: np.ndarray, piece: np.ndarray) -> np.ndarray:
        """The filter for arrays of places in `names`; -1 stands for no piece before."""
        pair = (before + 1) * (len(self.names) + 1) + piece
        slot = (pair * 0x9E3779B1 >> 7) % _SLOTS
        new = np.flatnonzero(self.slot_pair[slot] != pair)
        answer = self.slot_open[slot]
        if len(new):
            pairs, which = np.unique(pair[new], return_inverse=True)
            b, p = np.divmod(pairs, len(self.names) + 1)
            fresh = np.array([self.follows(self.names[x - 1] if x else "", self.names[y]) for x, y in zip(b.tolist(), p.tolist())])
            answer[new] = fresh[which]
            self.slot_pair[slot[new]], self.slot_open[slot[new]] = pair[new], answer[new]
            # Two pairs may have met in one slot; only the last one stays there.
            self.slot_open[slot[new]] = fresh[np.searchsorted(pairs, self.slot_pair[slot[new]])]
        return answer

    def paths(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """`path` for many short stretches at once, shorter ones first: all numbers, and how many each has."""
        sizes = np.array(list(map(len, texts)))
        n, width = len(texts), int(sizes[-1])
        points = np.array(texts, dtype=f"U{width}").view(np.uint32).reshape(n, width).T
        sums = np.zeros((width + 1, n), dtype=np.uint64)
        np.cumsum((points.astype(np.uint64) + np.uint64(1)) * _POWERS[0][:width, None], axis=0, out=sums[1:])
        cost, last, step = np.full((width + 1, n), np.inf), np.full((width + 1, n), -1, dtype=np.int32), np.ones((width + 1, n), dtype=np.int32)
        cost[0] = 0
        for end in range(1, width + 1):
            reach = int(np.searchsorted(sizes, end))
            for start in range(max(0, end - self.longest), end):
                row, piece = self._find(mixed((sums[end, reach:] - sums[start, reach:]) * _POWERS[1][start]))
                row += reach
                if self.merges:  # one path is open, so a piece found before is final
                    free = np.isinf(cost[end, row])
                    row, piece = row[free], piece[free]
                    fits = self._may_follow(last[start, row].astype(np.int64), piece)
                    row, piece = row[fits], piece[fits]
                through = cost[start, row] + self.weights[piece]
                better = through < cost[end, row]
                row = row[better]
                cost[end, row], last[end, row], step[end, row] = through[better], piece[better], end - start
            lost = reach + np.flatnonzero(np.isinf(cost[end, reach:]))
            cost[end, lost] = cost[end - 1, lost] + (0 if self.merges else self.fallback)
        found: list[list[np.ndarray]] = []
        at, rows = sizes.copy(), np.arange(len(texts))
        while len(rows := rows[at[rows] > 0]):
            piece = last[at[rows], rows]
            plain = piece >= 0
            found.append([rows[plain], at[rows][plain] * 4, self.numbers[piece[plain]]])
            for row in rows[~plain].tolist():
                spelled = self.spell(texts[row][at[row] - 1])
                found.append([np.full(len(spelled), row), at[row] * 4 - len(spelled) + 1 + np.arange(len(spelled)), np.array(spelled)])
            at[rows] -= step[at[rows], rows]
        row, place, number = (np.concatenate(x) for x in zip(*found))
        order = np.lexsort((place, row))
        return number[order].astype(np.int32), np.bincount(row, minlength=len(texts))

    def spell(self, character: str) -> list[int]:
        """Numbers for a character without a piece."""
        return [self.octet[b] for b in character.encode()] if self.octet else [self.unknown]

    def encode_all(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Piece numbers of all texts end to end, and where each text's begin (one more than texts)."""
        if len(self.known) > REMEMBERED:
            self._forget()
        units = [self.units.findall(self.prefix + t.replace(" ", SPACE)) if t else [] for t in texts]
        before = len(self.known)
        index = np.array(list(map(self.known.__getitem__, chain.from_iterable(units))), dtype=np.int64)
        if fresh := list(islice(self.known, before, None)):
            sizes = np.array(list(map(len, fresh)))
            order = np.argsort(sizes, kind="stable")
            short = order[sizes[order] <= SHORT]
            values, counts, at = [self.values], np.zeros(len(fresh), dtype=np.int64), np.zeros(len(fresh), dtype=np.int64)
            for part in np.split(short, range(20_000, len(short), 20_000)):
                if len(part):
                    numbers, counts[part] = self.paths([fresh[k] for k in part.tolist()])
                    values.append(numbers)
            for k in order[len(short):].tolist():
                values.append(np.array(self.path(fresh[k]), dtype=np.int32))
                counts[k] = len(values[-1])
            # Values stand in the order of the sizes.
            at[order] = len(self.values) + np.cumsum(counts[order]) - counts[order]
            self.values = np.concatenate(values)
            self.begins, self.counts = np.concatenate([self.begins, at]), np.concatenate([self.counts, counts])
        begin, size = self.begins[index], self.counts[index]
        ends = np.concatenate([[0], np.cumsum(size)])
        numbers = self.values[np.repeat(begin - ends[:-1], size) + np.arange(ends[-1])]
        return numbers, ends[np.concatenate([[0], np.cumsum([len(u) for u in units])]).astype(np.int64)]

    def encode(self, text: str) -> list[int]:
        """Piece numbers of a text; an empty text has none."""
        return self.encode_all([text])[0].tolist()

    def decode(self, numbers: list[int]) -> str:
        """Text that the pieces spell, without the space put before it; broken characters become U+FFFD."""
        return self.text_of(b"".join([self.spelling[k] for k in numbers]))

    def text_of(self, spelled: bytes) -> str:
        """Text for the joined spellings of its pieces."""
        return spelled.decode("utf-8", "replace")[bool(self.prefix and spelled[:1] == b" "):]


@cache
def compiled(model: bytes) -> Transducer:
    """The transducer of a model file's content, compiled once for each process."""
    return Transducer(model)


def _encoded(texts: pa.Array, transducer: Transducer) -> pa.Array:
    """Piece numbers of each text; null stays null."""
    numbers, ends = transducer.encode_all([x or "" for x in texts.to_pylist()])
    return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(numbers, pa.int32()), mask=texts.is_null())


def _decoded(lists: pa.Array, transducer: Transducer) -> pa.Array:
    """Text of each list of piece numbers; null stays null."""
    # Taking the pieces of all texts at once leaves their spellings end to end.
    spelled = transducer.spellings.take(lists.flatten())
    if not len(spelled):
        return pa.array(["" if x.is_valid else None for x in lists], pa.string())
    _, offsets, data = spelled.buffers()
    sizes = np.asarray(lists.value_lengths().fill_null(0))
    edges = np.frombuffer(offsets, np.int64)[np.concatenate([[0], np.cumsum(sizes)])].tolist()
    joined = memoryview(data)
    return pa.array([transducer.text_of(bytes(joined[a:b])) if x.is_valid else None for x, a, b in zip(lists, edges, edges[1:])], pa.string())


def _in_slices(columns: Iterator[pa.Array], model: bytes, work: Callable[[pa.Array, Transducer], pa.Array]) -> Iterator[pa.Array]:
    """Apply `work` to a few rows at a time, so that only their scratch data is held.

    Worker processes outlive their task, so what they remember of its texts is dropped at its end.
    """
    transducer = compiled(model)
    for column in columns:
        yield pa.concat_arrays([work(column[at:at + _ROWS], transducer) for at in range(0, max(len(column), 1), _ROWS)])
    transducer.rest()
    pa.default_memory_pool().release_unused()


def encode(text: Column, model: bytes) -> Column:
    """Piece numbers of each text by the model with the file content `model`; null stays null."""

    @F.arrow_udf(T.ArrayType(T.IntegerType()))
    def run(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _in_slices(texts, model, _encoded)

    return run.asNondeterministic()(text)


def decode(numbers: Column, model: bytes) -> Column:
    """Text of each list of piece numbers; null stays null."""

    @F.arrow_udf(T.StringType())
    def run(lists: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _in_slices(lists, model, _decoded)

    return run.asNondeterministic()(numbers)


def _checked(texts: pa.Array, transducer: Transducer) -> pa.Array:
    numbers = _encoded(texts, transducer)
    same = pc.equal(_decoded(numbers, transducer), texts.cast(pa.string())).fill_null(True)
    return pa.StructArray.from_arrays([numbers, same], names=["token_ids", "restored"])


def encode_and_check(text: Column, model: bytes) -> Column:
    """Struct (token_ids, restored): each text's piece numbers, and whether decoding them gives the text back.

    Both happen in one step, so that a task needs one compiled model.  A null text has null numbers and counts as restored.
    """
    kind = T.StructType([T.StructField("token_ids", T.ArrayType(T.IntegerType())), T.StructField("restored", T.BooleanType())])

    @F.arrow_udf(kind)
    def run(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _in_slices(texts, model, _checked)

    return run.asNondeterministic()(text)
