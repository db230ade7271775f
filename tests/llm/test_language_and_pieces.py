import os

import pytest
from pyspark.sql import functions as F

from salesmart.llm import language, mixing, pieces


def test_languages_of_unseen_texts(spark):
    learned = [("the cat and the dog went to the house with the others", "en"), ("there is nothing that they would rather have than this", "en"),
               ("der Hund und die Katze gehen nicht in das Haus", "de"), ("ich habe noch nie etwas so Schönes gesehen", "de"), ("no language", None), (None, "fr")]
    profiles = language.learn_profiles(spark.createDataFrame(learned, "text string, lang string"))
    assert list(profiles) == ["de", "en"]
    asked = [(1, "this is the other house"), (2, "die Hunde haben das nicht gesehen"), (3, None), (4, ""), (5, "12 + 7 = 19"), (6, "this is the other house")]
    docs = spark.createDataFrame(asked, "doc_id long, text string")
    found = {r.doc_id: r.language for r in language.add_language(docs, profiles).collect()}
    assert [found[k].lang for k in range(1, 7)] == ["en", "de", "und", "und", "und", "en"]
    assert all(0 <= x.score <= 1 for x in found.values())
    assert {r.language.lang for r in language.add_language(docs, {}).collect()} == {"und"}


def test_pieces_match_the_public_library(spark):
    library = pytest.importorskip("sentencepiece")
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no folder")
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    texts = ["Hello world", "", " two  spaces ", "naïve café", "日本語と🙂", "a" * 3000, "tab\tand\nline", None, "Hello world"]
    rows = (spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("ids", pieces.encode(F.col("text"), model))
            .withColumn("back", pieces.decode(F.col("ids"), model)).withColumn("checked", pieces.encode_and_check(F.col("text"), model)).orderBy("doc_id").collect())
    processor = library.SentencePieceProcessor(model_proto=model)
    for row in rows:
        assert row.checked.token_ids == row.ids and row.checked.restored == (row.back == row.text)
        if row.text is not None:
            assert list(row.ids) == processor.encode(row.text)
            assert row.back == processor.decode(list(row.ids))


def test_mix_of_odd_documents(spark):
    docs = spark.createDataFrame([(1, "a b c", "x", 5), (2, None, None, 6), (3, "", "y", 7), (4, "d e", None, 8)],
                                 "doc_id long, text string, source string, size long")
    plan = {r.doc_id: r for r in mixing.plan_copies(docs).collect()}
    assert {k: r["size"] for k, r in plan.items()} == {1: 3, 2: 0, 3: 0, 4: 2}
    assert all(r.copies <= 2 for r in plan.values()) and plan[3].rate == 0
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == docs.columns
    assert mixed.count() == sum(r.copies for r in plan.values())
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def plain_targets(sizes, share=1.5, most=2.0):
    """Share by weight and hand on what exceeds a cap until nothing does."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (3, 1, 2)[k % 3] for k, s in enumerate(order)}
    left, open_, targets = share * sum(sizes.values()), set(sizes), {}
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if level * weight[s] > most * sizes[s]}
        targets |= {s: most * sizes[s] if full else level * weight[s] for s in full or open_}
        left -= sum(targets[s] for s in full)
        open_ = open_ - full if full else set()
    return targets


@pytest.mark.parametrize("sizes", [{"a": 300, "b": 100, "c": 200}, {f"s{k}": (300, 100, 200)[k % 3] for k in range(6)}, {"a": 5}, {"a": 0, "b": 7, None: 90},
                                   {"a": 1, "b": 1000, "c": 10, "d": 10, "é": 400}, {"a": 0}])
def test_targets_match_plain_sharing(spark, sizes):
    found = {r.source: r.target for r in mixing.source_targets(spark.createDataFrame(list(sizes.items()), "source string, size long")).collect()}
    assert found == pytest.approx(plain_targets(sizes))
