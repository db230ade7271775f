from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from salesmart.llm import manifest


def digest(text):
    return sha256(text.encode()).hexdigest()


def joined(nodes):
    """Join nodes to one, as plain lists; also the siblings of each node on the way up."""
    proofs, below = [[] for _ in nodes], [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(k, min(k + 8, len(nodes))) for k in range(0, len(nodes), 8)]
        for run in runs:
            for k in run:
                for leaf in below[k]:
                    proofs[leaf] += [nodes[j] for j in run if j != k]
        below = [[leaf for k in run for leaf in below[k]] for run in runs]
        nodes = [digest("".join(nodes[k] for k in run)) for run in runs]
    return nodes[0], proofs


@pytest.mark.parametrize("levels", [1, 4])
def test_manifest_matches_plain_lists(spark, levels):
    # Records made up for the test; repeated and missing ids are in order of their leaves.
    sizes = {None: 1, "": 8, "B": 9, "a": 600, "é": 65, **{f"x{k:02}": 1 for k in range(10)}}
    records = [(None if k == 3 else k // 2 * 2 if k < 6 else k, name, f"t{k}") for name, n in sizes.items() for k in range(n)]
    rows = spark.createDataFrame(records, "doc_id long, lang string, proof string").repartition(7)
    rows = rows.withColumn("leaf", manifest.record_digest(F.col("doc_id"), F.col("lang"), F.col("proof")))
    leaves = {}
    for doc_id, lang, text in records:
        leaf = digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, lang, text)))
        leaves.setdefault(lang, []).append((doc_id is not None, doc_id or 0, leaf))
    order = sorted(leaves, key=lambda x: (x is not None, (x or "").encode()))
    subroots, proofs = zip(*(joined([leaf for *_, leaf in sorted(leaves[lang])]) for lang in order))
    root, above = joined(list(subroots))
    expected = {leaf: (subroots[g], root, proofs[g][k] + above[g]) for g, lang in enumerate(order) for k, (*_, leaf) in enumerate(sorted(leaves[lang]))}

    proof = F.col("witness.proof")
    found = (manifest.attach_witnesses(rows, levels=levels).withColumn("folded", manifest.folded_root(F.col("leaf"), proof))
             .withColumn("other", manifest.folded_root(F.sha2("leaf", 256), proof)).withColumn("siblings", manifest.proof_digest(proof)).collect())
    assert len(found) == len(records) and {r.leaf for r in found} == set(expected)
    for r in found:
        subroot, root, siblings = expected[r.leaf]
        assert (r.witness.subroot, r.witness.root, r.folded, r.siblings) == (subroot, root, root, digest("".join(siblings)))
        assert r.other != root


def test_manifest_of_nothing_and_of_one_row(spark):
    rows = spark.createDataFrame([(1, "en", digest("a"))], "doc_id long, lang string, leaf string")
    assert manifest.attach_witnesses(rows.limit(0)).count() == 0
    (row,) = manifest.attach_witnesses(rows).collect()
    assert row.witness.root == row.witness.subroot == digest("a") and row.witness.proof == []
