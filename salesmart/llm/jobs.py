"""Jobs over stored tables: each reads `<table>.parquet` under `source_dir` and returns one result table."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import language, lm, mixing, passages, pieces, quality, simhash, substrings, vectors, warc, web_text
from salesmart.session import ensure_checkpoint_dir, materialize


def _documents(spark: SparkSession, source_dir: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text", *columns)


def quality_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measurements, failed rules and verdict of every document."""
    return (quality.quality_ledger(_documents(spark, source_dir))
            .withColumn("base_failed", ~quality.passes(F.col("failures"), "base"))
            .withColumn("kept", quality.passes(F.col("failures"), "v1"))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
                    "n_lines", "failures"))


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(_documents(spark, source_dir))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words the training mix takes from every document."""
    plan = mixing.plan_copies(_documents(spark, source_dir, "source"))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "rate", "copies")


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document is left once 400-byte passages found anywhere else are removed."""
    found = passages.attach_cleaned(_documents(spark, source_dir))
    return found.select("doc_id", "cleaned.n_bytes", "cleaned.n_removed", "cleaned.n_spans", F.sha2("cleaned.kept", 256).alias("kept_sha256"))


def repeated_word_windows(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document is left once 20-word windows seen earlier are removed."""
    found = substrings.remove_repeats(_documents(spark, source_dir))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"), "n_spans")


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents is held out of the learning."""
    docs = _documents(spark, source_dir, "lang").withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    profiles = language.learn_profiles(docs.filter("not held_out"))
    found = language.add_language(docs.select("doc_id", "text", "held_out"), profiles)
    return found.select("doc_id", "held_out", F.col("language.lang").alias("lang_pred"), "language.score")


def language_model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log probability of every document; a seventh of the documents is held out of the training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    docs = _documents(spark, source_dir)
    training = docs.filter(~held_out).select("text")
    counts = materialize(lm.count_words(training), "word-counts")
    model = lm.train(training, counts)
    return (lm.score(docs, model, counts).withColumn("held_out", held_out).withColumn("train_tokens", F.lit(model.total).cast("long"))
            .select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"))


def near_duplicate_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding among those of its label."""
    return vectors.near_duplicates(spark.read.parquet(f"{source_dir}/embeddings.parquet"))


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all web pages to WARC archives, read these back and report every page's record."""
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/archives-{uuid.uuid4().hex}"
    warc.write_pages(spark.read.parquet(f"{source_dir}/pages.parquet"), path)
    number = r"^<urn:page:(-?\d*)(?:\.\d+)?>$"
    return (warc.read_archives(spark, path)
            .select(F.regexp_extract("record_id", number, 1).try_cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                    F.regexp_extract("refers_to", number, 1).try_cast("long").alias("refers_to"), "valid"))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every web page, without menus, adverts, comments and the like."""
    pages = spark.read.parquet(f"{source_dir}/pages.parquet").withColumn("text", web_text.extract_text(F.col("html")))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def tokenizer_model(path: str | None = None) -> bytes:
    """Content of a SentencePiece model file, by default piece_bpe_32k.model in the folder named by TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def encoded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token numbers of every document, and whether decoding them restores the text."""
    encoded = _documents(spark, source_dir).select("doc_id", pieces.encode_and_check(F.col("text"), tokenizer_model()).alias("encoded"))
    return encoded.select("doc_id", F.coalesce(F.size("encoded.token_ids"), F.lit(0)).alias("n_tokens"), "encoded.restored", "encoded.token_ids")
