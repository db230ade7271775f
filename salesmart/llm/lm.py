"""Log-bilinear neural language model, trained with noise-contrastive estimation.

The model predicts a word from the two before it: their vectors, each multiplied
by a matrix for its distance, add up to a query whose product with an output
vector, plus a bias, scores a word.  It knows the most frequent words; all others
share one entry, and a smoothed count model divides that entry's probability
among them, so the probabilities of all words add up to one.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.text import LOWER_ASCII
from salesmart.session import materialize

#: Entries of the neural model: words by frequency, then the shared entry and the start of a text.
SHORTLIST = 1022
#: Words whose counts every task holds; the counts of all others are joined to the documents by word.
FREQUENT = 1 << 17
#: A longer word is never held by every task, which bounds what is sent to them.
FREQUENT_BYTES = 64
#: Stands for the end of a text; white space cannot be a word.
END = b"\n"
SIZE = 16
ENTRIES = SHORTLIST + 2
OTHER, START = SHORTLIST, SHORTLIST + 1
_BATCH, _NOISE, _AVERAGERS = 4096, 64, 16


def tokens(text: bytes) -> list[bytes]:
    """Words with A-Z lowered, then the end."""
    return [*text.translate(LOWER_ASCII).split(), END]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows() -> pa.RecordBatch:
        return pa.record_batch([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], names=["word", "n"])

    counts: Counter[bytes] = Counter()
    for batch in batches:
        for text in batch.column(0):
            counts.update(tokens((text.as_py() or "").encode()))
            if len(counts) > 1_000_000:
                yield rows()
                counts = Counter()
    if counts:
        yield rows()


def count_words(texts: DataFrame) -> DataFrame:
    """Return (word, n): how often each token occurs in the one text column of `texts`."""
    return texts.mapInArrow(_count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class Model:
    """Everything that scoring needs besides the counts of infrequent words."""

    counts: dict[bytes, int]      #: frequent words, most frequent first
    total: int                    #: all training tokens
    distinct: int                 #: different training tokens
    parameters: np.ndarray | None = None

    @property
    def places(self) -> dict[bytes, int]:
        """Rank of each frequent word; the first ones are entries of the neural model."""
        return {w: k for k, w in enumerate(self.counts)}

    @property
    def entry_counts(self) -> np.ndarray:
        """Training tokens behind each entry, plus one; the start is never predicted."""
        listed = list(self.counts.values())[:SHORTLIST]
        out = np.zeros(ENTRIES)
        out[:len(listed)] = listed
        out[OTHER] = self.total - sum(listed)
        return out + (np.arange(ENTRIES) != START) * ((out > 0) | (np.arange(ENTRIES) == OTHER))


_SHAPES = {"words": (ENTRIES, SIZE), "near": (SIZE, SIZE), "far": (SIZE, SIZE), "out": (ENTRIES, SIZE), "bias": (ENTRIES,)}


def _parts(flat: np.ndarray) -> dict[str, np.ndarray]:
    """Views of a flat parameter vector by name."""
    parts, at = {}, 0
    for name, shape in _SHAPES.items():
        size = int(np.prod(shape))
        parts[name], at = flat[at:at + size].reshape(shape), at + size
    return parts


def _start_parameters(counts: np.ndarray) -> np.ndarray:
    """Small random vectors and the log frequency of each entry as its bias."""
    flat = np.random.default_rng(11).normal(0, 0.1, sum(int(np.prod(s)) for s in _SHAPES.values()))
    parts = _parts(flat)
    parts["near"] += np.eye(SIZE)
    parts["far"] += np.eye(SIZE)
    parts["bias"][:] = np.log(np.maximum(counts, 1e-9) / counts.sum())
    return flat.astype(np.float32)


def _sum_rows(rows: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sum of the vectors that belong to each entry."""
    return np.bincount((rows[:, None] * SIZE + np.arange(SIZE)).ravel(), weights=values.ravel(), minlength=ENTRIES * SIZE).reshape(ENTRIES, SIZE)


def nce_step(flat: np.ndarray, squares: np.ndarray, far: np.ndarray, near: np.ndarray, word: np.ndarray, noise: np.ndarray,
             log_noise: np.ndarray, rate: float = 0.1) -> None:
    """One step on a batch: tell each true word from noise words drawn by frequency, shared by the batch."""
    p = _parts(flat)
    few = np.float32(np.log(len(noise)))
    r1, r2 = p["words"][near], p["words"][far]
    query = r1 @ p["near"] + r2 @ p["far"]
    true = np.einsum("ij,ij->i", query, p["out"][word]) + p["bias"][word] - log_noise[word] - few
    false = query @ p["out"][noise].T + p["bias"][noise] - log_noise[noise] - few
    up = 1 / (1 + np.exp(np.clip(true, -30, 30)))
    down = 1 / (1 + np.exp(np.clip(-false, -30, 30)))
    d_query = up[:, None] * p["out"][word] - down @ p["out"][noise]
    slope = np.empty_like(flat)
    g = _parts(slope)
    g["near"][:], g["far"][:] = r1.T @ d_query, r2.T @ d_query
    g["words"][:] = _sum_rows(near, d_query @ p["near"].T) + _sum_rows(far, d_query @ p["far"].T)
    g["out"][:] = _sum_rows(word, up[:, None] * query) - _sum_rows(noise, down.T @ query)
    g["bias"][:] = np.bincount(word, up, ENTRIES) - np.bincount(noise, down.sum(axis=0), ENTRIES)
    slope /= len(word)
    squares += slope * slope
    flat += np.float32(rate) * slope / np.sqrt(squares + np.float32(1e-10))


def _placed(texts: pa.Array, places: dict[bytes, int]) -> Iterator[tuple[list[bytes], np.ndarray, np.ndarray]]:
    """Tokens of each text, their ranks (-1 if infrequent), and their entries after two starts."""
    get = places.get
    for text in texts:
        words = tokens((text.as_py() or "").encode())
        ranks = np.array([get(w, -1) for w in words])
        entries = np.full(len(words) + 2, START)
        entries[2:] = np.where((ranks < 0) | (ranks >= SHORTLIST), OTHER, ranks)
        yield words, ranks, entries


def _train(model: Model, flat: np.ndarray):
    places, frequency = model.places, model.entry_counts / model.entry_counts.sum()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, squares, seen = flat.copy(), np.full(len(flat), 1e-4, dtype=np.float32), 0
        log_noise = np.log(np.maximum(frequency, 1e-12)).astype(np.float32)
        random = np.random.default_rng(13)
        held: list[np.ndarray] = []
        waiting = 0

        def learn() -> int:
            triples = np.concatenate(held)
            for at in range(0, len(triples), _BATCH):
                far, near, word = triples[at:at + _BATCH].T
                nce_step(own, squares, far, near, word, random.choice(ENTRIES, _NOISE, p=frequency), log_noise)
            return len(triples)

        for batch in batches:
            for _, _, ids in _placed(batch.column(0), places):
                held.append(np.stack([ids[:-2], ids[1:-1], ids[2:]], axis=1))
                waiting += len(ids) - 2
                if waiting >= 16 * _BATCH:
                    seen += learn()
                    held, waiting = [], 0
        if held:
            seen += learn()
        if seen:
            yield pa.record_batch([pa.array([int(random.integers(1 << 30)) ^ seen]), pa.array([float(seen)]),
                                   pa.array([(own.astype(np.float64) * seen).tolist()], pa.list_(pa.float64()))], names=["task", "seen", "sums"])

    return run


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen, sums = 0.0, 0.0
    for batch in batches:
        for s, v in zip(batch.column("seen").to_pylist(), batch.column("sums")):
            seen, sums = seen + s, sums + np.asarray(v.values)
    if seen:
        yield pa.record_batch([pa.array([seen]), pa.array([sums.tolist()], pa.list_(pa.float64()))], names=["seen", "sums"])


def train(texts: DataFrame, counts: DataFrame, rounds: int = 2) -> Model:
    """Fit a model to all texts of the one text column of `texts`, whose token counts are `counts`.

    Each round, every task runs through its own texts from the common parameters,
    and the results are averaged by the tokens seen.  The driver gets the frequent
    words and at most 16 parameter vectors, whatever the number of texts.
    """
    totals = counts.agg(F.sum("n"), F.count(F.lit(1))).first()
    top = counts.filter(F.length("word") <= FREQUENT_BYTES).orderBy(F.desc("n"), "word").limit(FREQUENT).collect()
    model = Model({bytes(r.word): r.n for r in top}, totals[0] or 0, totals[1])
    flat = _start_parameters(model.entry_counts)
    for _ in range(rounds):
        trained = texts.mapInArrow(_train(model, flat), "task long, seen double, sums array<double>")
        parts = trained.repartition(_AVERAGERS, "task").mapInArrow(_add_up, "seen double, sums array<double>").collect()
        if parts:
            flat = (sum(np.array(r.sums) for r in parts) / sum(r.seen for r in parts)).astype(np.float32)
    model.parameters = flat
    return model


def score_tables(flat: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Scores by the word before and by the one before that, and the log of each context's sum over all words."""
    p = {k: v.astype(np.float32) for k, v in _parts(flat).items()}
    near = p["words"] @ p["near"] @ p["out"].T + p["bias"]
    far = p["words"] @ p["far"] @ p["out"].T
    near[:, START] = -np.inf
    shift = near.max(axis=1, keepdims=True)
    # exp(near + far) summed over words is one matrix product.
    spread = far.max(axis=1, keepdims=True)
    norm = np.log(np.exp(far - spread) @ np.exp(near - shift).T) + spread + shift.T
    return near, far, norm


def _scorer(model: Model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = model.places
        near, far, norm = score_tables(model.parameters)
        logs = np.log10(np.array([*model.counts.values(), 0]) + 1.0)  # the last one is for rank -1
        for batch in batches:
            rows: list[tuple] = []
            for words, ranks, ids in _placed(batch.column(1), places):
                a, b, c = ids[:-2], ids[1:-1], ids[2:]
                neural = float((near[b, c] + far[a, c] - norm[a, b]).sum(dtype=np.float64)) / np.log(10)
                known, other = logs[ranks], c == OTHER
                # Frequent words outside the shortlist still need their share of the common entry.
                rare = Counter([words[k] for k in np.flatnonzero(ranks < 0).tolist()])
                rows.append((len(words), int((ranks >= 0).sum()), float(known.sum()), neural, float(known[other].sum()), int(other.sum()), rare))
            columns = list(zip(*rows)) or [()] * 7
            sizes = np.concatenate([[0], np.cumsum([len(r) for r in columns[6]])]).astype(np.int32)
            rare = pa.StructArray.from_arrays([pa.array([w for r in columns[6] for w in r], pa.binary()),
                                               pa.array([n for r in columns[6] for n in r.values()], pa.int64())], names=["word", "n"])
            yield pa.record_batch([batch.column(0), *(pa.array(x, t) for x, t in zip(columns[:6], (
                pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.float64(), pa.int64()))), pa.ListArray.from_arrays(pa.array(sizes), rare)],
                names=["key", "n_tokens", "known", "logs", "neural", "shared", "others", "rare"])

    return run


def score(docs: DataFrame, model: Model, counts: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Return (key, n_tokens, n_known, base_score, score), all logs to base 10.

    base_score is the text's log probability under add-one word counts, score the
    one under the neural model.  Keys are unique integers.  A null text is empty
    and consists of the end alone.
    """
    own = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    scored = materialize(own.mapInArrow(_scorer(model), (
        "key long, n_tokens long, known long, logs double, neural double, shared double, others long, rare array<struct<word:binary,n:long>>")), "scores")
    rare = (scored.select("key", F.explode("rare").alias("r")).select("key", F.col("r.word").alias("word"), F.col("r.n").alias("times"))
            .join(counts, "word").groupBy("key")
            .agg(F.sum("times").alias("_known"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("_logs")))
    listed = list(model.counts.values())[:SHORTLIST]
    # Tokens and distinct words behind the common entry, and one word never seen.
    tail = np.log10(model.total - sum(listed) + model.distinct - len(listed) + 1)
    extra = F.coalesce("_logs", F.lit(0.0))
    return (scored.drop("rare").join(rare, "key", "left")
            .select(F.col("key").alias(key), "n_tokens", (F.col("known") + F.coalesce("_known", F.lit(0))).alias("n_known"),
                    (F.col("logs") + extra - F.col("n_tokens") * F.lit(float(np.log10(model.total + model.distinct + 1)))).alias("base_score"),
                    (F.col("neural") + F.col("shared") + extra - F.col("others") * F.lit(float(tail))).alias("score")))
