"""Language identification with hyperdimensional profiles.

Every letter owns a random vector of +1 and -1.  A letter trigram is bound from
its letters' vectors, each rotated by its place in the trigram and multiplied, so
that order matters.  A text is the sum (bundle) of its trigrams, a language is the
bundle of its training texts, and a text gets the language at the least angle.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.llm.text import blocks, utf8_view

DIMENSIONS = 512
#: Letter classes: 0 for anything but letters, 1 to 26 for a to z, the rest shared by all other letters.
CLASSES = 41
UNDETERMINED = "und"
_ROWS = 256


@cache
def _letter_classes() -> np.ndarray:
    """Class of every code point; upper and lower case agree."""
    table = np.zeros(0x110000, dtype=np.int32)
    for point in range(0x110000):
        letter = chr(point)
        if letter.isalpha():
            low = ord(letter.lower()[0])
            table[point] = low - 96 if 97 <= low <= 122 else 27 + low * 2654435761 % 2**32 % (CLASSES - 27)
    return table


@cache
def _trigram_vectors() -> np.ndarray:
    """One bound vector for each trigram of letter classes."""
    letters = np.random.default_rng(7).choice(np.array([-1, 1], dtype=np.int8), (CLASSES, DIMENSIONS))
    bound = np.roll(letters, 2, axis=1)[:, None, None] * np.roll(letters, 1, axis=1)[None, :, None] * letters[None, None]
    return bound.reshape(-1, DIMENSIONS)


def bundles(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (first row, one vector per text) for consecutive groups of texts; a text without letters gives zeros."""
    data, offsets = utf8_view(texts)
    for a, b in ((x, min(x + _ROWS, hi)) for lo, hi in blocks(offsets) for x in range(lo, hi, _ROWS)):
        own = data[offsets[a]:offsets[b]]
        begins = np.concatenate([[0], np.cumsum((own & 0xC0) != 0x80)])[offsets[a:b + 1] - offsets[a]]
        classes = _letter_classes()[np.frombuffer(own.tobytes().decode().encode("utf-32-le"), np.uint32)]
        row = np.repeat(np.arange(b - a), np.diff(begins))
        # White space and signs between words count as one.
        keep = classes > 0
        keep[1:] |= classes[:-1] > 0
        classes, row = classes[keep], row[keep]
        # A text begins and ends like a word, so a single letter has a trigram too.
        padded = np.zeros(len(classes) + 2 * (b - a), dtype=np.int32)
        padded[np.arange(len(classes)) + 2 * row + 1] = classes
        classes, row = padded, np.repeat(np.arange(b - a), np.bincount(row, minlength=b - a) + 2)
        codes = (classes[:-2] * CLASSES + classes[1:-1]) * CLASSES + classes[2:]
        whole = (row[:-2] == row[2:]) & (codes > 0)
        codes, row = codes[whole], row[:-2][whole]
        seen = np.zeros(CLASSES**3, dtype=bool)
        seen[codes] = True
        used = np.flatnonzero(seen)
        column = np.zeros(CLASSES**3, dtype=np.int64)
        column[used] = np.arange(len(used))
        counts = np.bincount(row * len(used) + column[codes], minlength=(b - a) * len(used)).reshape(b - a, len(used))
        yield a, counts.astype(np.float32) @ _trigram_vectors()[used].astype(np.float32)


def _sum_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[str, np.ndarray] = {}
    for batch in batches:
        names = np.array(batch.column(1).to_pylist(), dtype=object)
        for first, vectors in bundles(batch.column(0)):
            own = names[first:first + len(vectors)]
            for name in set(own):
                total[name] = total.get(name, 0) + vectors[own == name].sum(axis=0, dtype=np.float64)
    if total:
        yield pa.record_batch([pa.array(list(total)), pa.array([v.astype(np.int64).tolist() for v in total.values()], pa.list_(pa.int64()))],
                              names=["lang", "bundle"])


def learn_profiles(labelled: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, np.ndarray]:
    """Bundle all texts of each language into its unit-length prototype.

    Rows with a null text or language teach nothing.  Only one vector for each
    language reaches the driver.
    """
    known = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    sums = (known.mapInArrow(_sum_by_language, "lang string, bundle array<long>")
            .select("lang", F.posexplode("bundle").alias("at", "value"))
            .groupBy("lang", "at").agg(F.sum("value").alias("value"))
            .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("at", "value"))).alias("bundle")))
    profiles = {r.lang: np.array([x.value for x in r.bundle], dtype=np.float64) for r in sums.collect()}
    return {k: (v / np.linalg.norm(v)).astype(np.float32) for k, v in sorted(profiles.items()) if v.any()}


def add_language(docs: DataFrame, profiles: dict[str, np.ndarray], text: str = "text", name: str = "language") -> DataFrame:
    """Add one struct column (lang, score): the nearest profile and its cosine, at least 0.

    A text that is null or has no letter gets `und` with score 0, and so does every
    text if there are no profiles.  Equal cosines go to the first name in order.
    """
    names, prototypes = np.array(list(profiles), dtype=object), np.array(list(profiles.values()))

    @F.arrow_udf(T.StructType([T.StructField("lang", T.StringType()), T.StructField("score", T.DoubleType())]))
    def predict(texts: pa.Array) -> pa.Array:
        found = np.full(len(texts), UNDETERMINED, dtype=object)
        score = np.zeros(len(texts))
        for first, vectors in bundles(texts) if len(names) else ():
            size = np.linalg.norm(vectors, axis=1)
            cosines = vectors @ prototypes.T / np.maximum(size, 1e-9)[:, None]
            rows = np.flatnonzero(size > 0)
            found[first + rows] = names[cosines[rows].argmax(axis=1)]
            score[first + rows] = np.clip(cosines[rows].max(axis=1), 0, 1)
        return pa.StructArray.from_arrays([pa.array(found, pa.string()), pa.array(score)], names=["lang", "score"])

    return docs.withColumn(name, predict.asNondeterministic()(F.col(text)))
