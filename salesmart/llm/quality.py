"""Quality rules kept as a ledger: every rule is evaluated once per document and stored as one bit.

The ledger holds the measurements and the failure bits of all rules.  A policy
is a named set of rules; applying another policy, or asking what a rule alone
removes, only combines stored bits and never reads a text again.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Rule name -> SQL condition over the measurements that is true when a document fails.  Bit k is the k-th rule.
RULES: dict[str, str] = {
    "few_words": "n_words < 50",
    "repeated_windows": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > 3 * n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 20 * n_words",
}
#: Policies by version; later versions never change earlier ones.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("few_words", "repeated_windows"),
    "v1": tuple(RULES),
}

_SYMBOLS = re.compile(rb"[^#*$%&|<>]+")
_MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")


def measure(text: bytes) -> tuple[int, ...]:
    """Words, code points in words, symbols, lines with a word, repeated lines, and words in repeated 3-word windows."""
    words = text.split()
    n = len(words)
    # Code points are the bytes that do not continue another.
    chars = np.frombuffer(b"".join(words), np.uint8)
    word_chars = len(chars) - int(np.count_nonzero((chars & 0xC0) == 0x80))
    symbols = len(_SYMBOLS.sub(b"", text))
    lines = [x for x in text.split(b"\n") if x.split(None, 1)]
    repeated = 0
    if n > 3:
        number: dict[bytes, int] = {}
        ids = np.array([number.setdefault(w, len(number)) for w in words], dtype=np.int64)
        # Number pairs first, so that a window's number is exact at any length.
        pairs = np.unique(ids[:-1] * len(number) + ids[1:], return_inverse=True)[1]
        _, which, counts = np.unique(pairs[:-1] * len(number) + ids[2:], return_inverse=True, return_counts=True)
        again = counts[which] > 1
        covered = np.zeros(n, dtype=bool)
        for k in range(3):
            covered[k:n - 2 + k] |= again
        repeated = int(covered.sum())
    return n, word_chars, symbols, len(lines), len(lines) - len(set(lines)), repeated


@F.arrow_udf(T.StructType([T.StructField(x, T.LongType()) for x in _MEASURES]))
def _measured(texts: pa.Array) -> pa.Array:
    rows = np.array([measure((x.as_py() or "").encode()) for x in texts], dtype=np.int64).reshape(-1, len(_MEASURES))
    return pa.StructArray.from_arrays([pa.array(c) for c in rows.T], names=list(_MEASURES))


def add_ledger(docs: DataFrame, text: str = "text", name: str = "quality") -> DataFrame:
    """Add one struct column holding every measurement and `failures`, the bitmask of failed rules.

    A null text has no words.  Rows and all other columns stay as they are.
    """
    measured = docs.withColumn(name, _measured.asNondeterministic()(F.col(text)))
    bits = [f"IF({re.sub(r'\b([a-z]+_[a-z_]+)\b', rf'`{name}`.\1', rule)}, {1 << k}L, 0L)" for k, rule in enumerate(RULES.values())]
    return measured.withColumn(name, F.col(name).withField("failures", F.expr(" + ".join(bits))))


def policy_mask(policy: str) -> int:
    """Bits of the rules that a policy applies."""
    order = list(RULES)
    return sum(1 << order.index(rule) for rule in POLICIES[policy])


def passes(failures: Column, policy: str = "v1") -> Column:
    """True if none of the policy's rules failed."""
    return failures.bitwiseAND(F.lit(policy_mask(policy))) == 0


def quality_ledger(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Return (key, measurements..., failures), one row per row of `docs`."""
    own = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return add_ledger(own, "text", "quality").select(F.col("key").alias(key), "quality.*")


def ablate(ledger: DataFrame, policy: str = "v1") -> DataFrame:
    """What each rule of a policy removes: (rule, failed, failed_alone).

    `failed_alone` counts documents that would stay if only this rule were
    dropped.  Documents are first counted by their distinct bit patterns, of
    which there are at most 2 to the number of rules.
    """
    patterns = (ledger.select(F.col("failures").bitwiseAND(F.lit(policy_mask(policy))).alias("bits"))
                .groupBy("bits").agg(F.count(F.lit(1)).alias("n")))
    order = list(RULES)
    rules = F.explode(F.array(*(F.struct(F.lit(r).alias("rule"), F.lit(1 << order.index(r)).alias("bit")) for r in POLICIES[policy])))
    return (patterns.select("bits", "n", rules.alias("r"))
            .groupBy("r.rule").agg(
                F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("n")).otherwise(0)).alias("failed"),
                F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("failed_alone")))
