import hashlib
import random

from salesmart.llm import prefixes


def test_nodes_match_plain_loops(spark):
    # Conversations made up for the test: few different turns, so that many beginnings are shared.
    pick = random.Random(3)
    talks = {k: [(pick.choice(["user", None]), pick.choice(["a", "b c", None])) for _ in range(pick.randint(1, 6))] for k in range(-20, 400, 3)}
    talks |= {k: talks[1] for k in range(1000, 400_000, 7919)}
    turns = spark.createDataFrame([(k, n, *t, "x") for k, talk in talks.items() for n, t in enumerate(talk)] + [(None, 0, "user", "lost", "x")],
                                  "conv_id long, turn int, role string, text string, path string")
    talks |= {500: [], 501: []}
    ids = spark.createDataFrame([(k,) for k in talks], "conv_id long")
    members = {}
    for k, talk in talks.items():
        path = tuple((r or "", t or "") for r, t in talk)
        for d in range(len(path) + 1):
            members.setdefault(path[:d], []).append((k, d == len(path)))
    below = {p: [q for q in members if q[:len(p)] == p] for p in members}
    expected = sorted((
        min(found)[0], len(p), min(members[p[:-1]])[0] if p else None, len(found), sum(len(q) == len(p) + 1 for q in below[p]),
        sum(len(below[q]) == 1 for q in below[p]), sum((len(members[q]) - 1) * len(q[-1][1].split()) for q in below[p] if q),
        hashlib.sha256(",".join(str(k) for k, last in sorted(found) if last).encode()).hexdigest()) for p, found in members.items())
    assert sorted(map(tuple, prefixes.prefix_nodes(prefixes.conversation_paths(turns, ids)).collect())) == expected


def test_long_and_missing_conversations(spark):
    length = 20_000
    turns = spark.range(2 * length).selectExpr("id % 2 as conv_id", "id div 2 as turn", "'user' as role", "string(id div 3) as text")
    found = prefixes.prefix_nodes(prefixes.conversation_paths(turns)).collect()
    assert max(r.depth for r in found) == length and sum(r.n_children == 0 for r in found) == 2
    assert prefixes.prefix_nodes(prefixes.conversation_paths(turns.limit(0))).count() == 0
