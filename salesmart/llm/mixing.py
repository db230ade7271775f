"""Mix document sources to target weights by repeating and sampling whole documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.text import count_words
from salesmart.session import materialize


def cycled_weights(weights: tuple[float, ...] = (3, 1, 2)) -> Column:
    """Weight of the source at 1-based position `_place`, taken from `weights` over and over."""
    return F.element_at(F.array(*(F.lit(float(w)) for w in weights)), ((F.col("_place") - 1) % len(weights) + 1).cast("int"))


def source_targets(sized: DataFrame, share: float = 1.5, max_repeats: float = 2.0,
                   weights: tuple[float, ...] = (3, 1, 2)) -> DataFrame:
    """Return one row per source: (source, source_size, target).

    `sized` has columns source and size.  Sources are ordered by code point, null
    last, and weighed in turn.  Together they get `share` times all sizes.  A
    source stops at `max_repeats` times its own size and the excess goes to the
    others by weight until none is above, which means target = min(cap, level *
    weight) for one common level; the level follows from running sums over the
    sources ordered by cap / weight.  The windows see one row per source.
    """
    sizes = sized.groupBy("source").agg(F.sum("size").cast("double").alias("source_size"))
    placed = (sizes.withColumn("_place", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
              .withColumn("_weight", cycled_weights(weights)).withColumn("_cap", F.lit(float(max_repeats)) * F.col("source_size")))
    everything = Window.partitionBy()
    before = Window.orderBy(F.col("_cap") / F.col("_weight"), "_place").rowsBetween(Window.unboundedPreceding, -1)
    levelled = (placed.withColumn("_total", F.least(F.lit(float(share)) * F.sum("source_size").over(everything), F.sum("_cap").over(everything)))
                .withColumn("_left", F.col("_total") - F.coalesce(F.sum("_cap").over(before), F.lit(0.0)))
                .withColumn("_open", F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(before), F.lit(0.0)))
                .withColumn("_level", F.col("_left") / F.col("_open")))
    # The first source that the level does not fill sets the level for all; of sources that tie it is the first in the windows' order.
    level = F.min_by("_level", F.when(F.col("_level") * F.col("_weight") <= F.col("_cap"), F.struct(F.col("_cap") / F.col("_weight"), "_place"))).over(everything)
    return (levelled.withColumn("_level", level)
            .select("source", F.col("source_size").cast("long").alias("source_size"),
                    F.coalesce(F.least("_cap", F.col("_level") * F.col("_weight")), F.col("_cap")).alias("target")))


def _planned(docs: DataFrame, key: str, size: Column, source: str, seed: int, share: float, max_repeats: float,
             weights: tuple[float, ...]) -> DataFrame:
    """Add one struct column `_mix` with the source's figures, its rate and the document's copies.

    The table of one row per source is stored first.  Spark then knows its size when it
    plans the join, and does not shuffle the documents if the sources are few.
    """
    targets = materialize(source_targets(docs.select(F.col(source).alias("source"), size.alias("size")), share, max_repeats, weights),
                          "source-targets")
    rate = F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(float(max_repeats)))).otherwise(0.0)
    source_row = targets.withColumn("rate", rate).select(F.struct("source", "source_size", "target", "rate").alias("_of"))
    drawn = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(1 << 52)) / F.lit(float(1 << 52))
    whole = F.floor("_of.rate")
    copies = whole + (drawn < F.col("_of.rate") - whole).cast("long")
    return (docs.join(source_row, F.col(source).eqNullSafe(F.col("_of.source")))
            .withColumn("_mix", F.struct("_of.source_size", "_of.target", "_of.rate", copies.alias("copies"))).drop("_of"))


def plan_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", seed: int = 17,
                share: float = 1.5, max_repeats: float = 2.0, weights: tuple[float, ...] = (3, 1, 2)) -> DataFrame:
    """Return (key, size, source_size, target, rate, copies) for every document.

    rate is the source's target over its size.  A document is taken floor(rate)
    times, plus once more if a number drawn from a hash of its key and `seed`
    falls below the fraction, so reruns agree and no order matters.  An empty or
    null text has size 0 and follows its source's rate; a source without any
    words has rate 0.
    """
    own = docs.select(F.col(key).alias("key"), count_words(F.col(text)).alias("size"), F.col(source).alias("source"))
    planned = _planned(own, "key", F.col("size"), "source", seed, share, max_repeats, weights)
    return planned.select(F.col("key").alias(key), "size", "_mix.*")


def mix_sources(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", seed: int = 17,
                share: float = 1.5, max_repeats: float = 2.0, weights: tuple[float, ...] = (3, 1, 2)) -> DataFrame:
    """Emit the rows of `docs` as often as `plan_copies` takes them, all columns unchanged."""
    planned = _planned(docs, key, count_words(F.col(text)), source, seed, share, max_repeats, weights)
    return (planned.withColumn("_mix", F.explode(F.array_repeat(F.lit(1), F.col("_mix.copies").cast("int"))))
            .select(*docs.columns))
