"""What each quality rule removes, against a plain loop over the documents' failure bits."""

from salesmart.llm import quality


def test_ablation_matches_a_loop_over_documents(spark):
    varied = " ".join(f"word{n}" for n in range(60))
    texts = [varied, varied, None, "", "too short", "same words again " * 40, " ".join(f"# {n}abc" for n in range(60)), "x\n" * 70]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    ledger = quality.quality_ledger(docs)
    failures = [r.failures for r in ledger.collect()]
    assert failures.count(0) == 2
    for policy, rules in quality.POLICIES.items():
        mask = quality.policy_mask(policy)
        expected = {}
        for rule in rules:
            bit = 1 << list(quality.RULES).index(rule)
            expected[rule] = (sum(bool(f & bit) for f in failures), sum(f & mask == bit for f in failures))
        assert {r.rule: (r.failed, r.failed_alone) for r in quality.ablate(ledger, policy).collect()} == expected
        assert any(alone for _, alone in expected.values())
    assert quality.ablate(ledger.limit(0)).count() == 0
