"""Turn raw documents into token sequences for training, stage by stage.

Each stage takes (spark, docs, source_dir) and returns a table that is written as
Parquet and read again as the next stage's documents.  All stages but the last
return the columns of `documents`.  A doc_id can be null or repeated; null texts
count as empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import mixing, passages, pieces, quality, simhash
from salesmart.llm.jobs import tokenizer_model
from salesmart.session import materialize

#: Passages of over 50 words are to go; nearly all of them are at least this long.
PASSAGE_BYTES = 250


def number_rows(docs: DataFrame) -> DataFrame:
    """Add `_row`, a number of its own for every row in the order of doc_id, rows without one last.

    That is doc_id itself unless a row lacks it or shares it with another.
    """
    unclear = docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("times")).filter("times > 1 or doc_id is null")
    if unclear.isEmpty():
        return docs.withColumn("_row", F.col("doc_id"))
    # The place spreads the rows of one doc_id over many tasks; stored numbers stay the same for every reader.
    ordered = docs.withColumn("_row", F.monotonically_increasing_id()).orderBy(F.col("doc_id").asc_nulls_last(), "_row")
    return materialize(ordered.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")


def keep_good_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that fail the quality policy."""
    judged = quality.add_ledger(docs, name="_quality")
    return judged.filter(quality.passes(F.col("_quality.failures"))).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one row of every near-duplicate group, that with the least doc_id."""
    rows = number_rows(docs)
    first = simhash.near_duplicates(rows, "_row").filter("_row = component_id").select("_row")
    return rows.join(first, "_row", "left_semi").select(*docs.columns)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Cut passages of PASSAGE_BYTES or more that occur anywhere else; n_chars follows the text."""
    cleaned = passages.attach_cleaned(number_rows(docs), "_row", length=PASSAGE_BYTES, name="_cleaned", widen=True)
    return (cleaned.withColumn("text", F.when(F.col("text").isNotNull(), F.col("_cleaned.kept").cast("string")))
            .withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns))


def mix_to_target_weights(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Repeat or thin out documents until every source has its share of words."""
    return mixing.mix_sources(docs)


def encode_as_tokens(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Encode every text; `restored` tells whether decoding gives the text back."""
    encoded = docs.select("doc_id", "source", "lang", pieces.encode_and_check(F.col("text"), tokenizer_model()).alias("encoded"))
    return encoded.select("doc_id", "source", "lang", F.coalesce(F.size("encoded.token_ids"), F.lit(0)).alias("n_tokens"), "encoded.restored", "encoded.token_ids")


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", remove_repeated_passages),
    ("source_mix", mix_to_target_weights),
    ("token_sequences", encode_as_tokens),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run all stages over `documents.parquet` under `source_dir`."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, source_dir), name)
    return docs
