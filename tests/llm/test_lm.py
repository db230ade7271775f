"""Language-model scores against plain counting, and probabilities that add up to one."""

import math
import re
from collections import Counter

import numpy as np

from salesmart.llm import lm

END = None


def _tokens(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lowered), END]


def test_counts_and_base_score_match_plain_counting(spark):
    # The second half of the texts is only scored; É stays as it is, unlike A-Z.
    texts = ["The cat sat", "the CAT ran\taway", "École École école", None, "", "a " * 300,
             "the dog sat", "unseen words only", "École", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    training = docs.filter("doc_id < 6").select("text")
    counts = lm.count_words(training)
    model = lm.train(training, counts)
    seen = Counter(t for text in texts[:6] for t in _tokens(text))
    total = sum(seen.values())
    found = {r.doc_id: r for r in lm.score(docs, model, counts).collect()}
    assert (model.total, model.distinct, len(found)) == (total, len(seen), len(texts))
    for key, text in enumerate(texts):
        words = _tokens(text)
        base = sum(math.log10((seen[w] + 1) / (total + len(seen) + 1)) for w in words)
        assert (found[key].n_tokens, found[key].n_known) == (len(words), sum(w in seen for w in words))
        assert math.isclose(found[key].base_score, base, rel_tol=1e-9)
        assert math.isfinite(found[key].score) and found[key].score < 0

    near, far, norm = lm.score_tables(model.parameters)
    for before, last in ((lm.START, lm.START), (lm.START, 0), (0, 1), (lm.OTHER, 2)):
        assert math.isclose(np.exp(near[last] + far[before] - norm[before, last]).sum(), 1, abs_tol=1e-3)
