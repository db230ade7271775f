import random

import corpus_pipeline
from salesmart.session import materialize


def documents(spark, rows):
    """Rows of (doc_id, text) with the other columns of `documents`."""
    return spark.createDataFrame([(k, t, "en", "web", len(t)) for k, t in rows], "doc_id long, text string, lang string, source string, n_chars long")


def made_up_text(seed, n_words):
    """Words of four letters, made up for the test."""
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefghijklmnopqrstuvwxyz", k=4)) for _ in range(n_words))


def test_shared_passage_of_52_words_is_removed(spark):
    shared = made_up_text(0, 52)
    own = [made_up_text(seed, 60) for seed in range(1, 5)]
    docs = documents(spark, [(1, f"{own[0]} {shared} {own[1]}"), (2, f"{own[2]} {shared} {own[3]}")])
    found = {r.doc_id: r for r in corpus_pipeline.remove_repeated_passages(spark, docs, "").collect()}
    assert found[1].text == own[0] + own[1] and found[2].text == own[2] + own[3]
    assert found[1].n_chars == len(found[1].text)


def test_repeated_and_missing_doc_ids_keep_their_texts(spark):
    texts = [made_up_text(seed, 120) for seed in range(10, 15)]
    rows = [(1, texts[0]), (1, texts[0]), (2, texts[1]), (2, texts[2]), (None, texts[3]), (None, texts[4]), (None, texts[4]), (None, texts[1]), (3, texts[0])]
    docs = documents(spark, rows)
    expected = sorted([("1", texts[0]), ("2", texts[1]), ("2", texts[2]), ("None", texts[3]), ("None", texts[4])])
    for stage in (corpus_pipeline.keep_one_of_each_group, corpus_pipeline.remove_repeated_passages):
        docs = materialize(stage(spark, docs, ""), "stage")
        assert sorted((str(r.doc_id), r.text) for r in docs.collect()) == expected


def test_passages_are_cut_from_the_row_that_holds_them(spark):
    shared = made_up_text(0, 80)
    own = [made_up_text(seed, 60) for seed in range(20, 24)]
    docs = documents(spark, [(None, f"{own[0]} {shared}"), (None, own[1]), (5, f"{own[2]} {shared}"), (5, own[3])])
    found = sorted(r.text for r in corpus_pipeline.remove_repeated_passages(spark, docs, "").collect())
    assert found == sorted(own)
