import random
from collections import Counter

import numpy as np
import pytest

from salesmart.llm import jobs, mixing, passages, quality, simhash, substrings, vectors, warc
from salesmart.llm.suffixes import suffix_array


def documents(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def made_up_texts():
    """Texts made up for the test: shared passages, copies, odd and empty rows."""
    pick = random.Random(4)
    words = [f"w{k}é" for k in range(400)]
    shared = " ".join(pick.choices(words, k=150))
    own = [" ".join(pick.choices(words, k=120)) for _ in range(12)]
    return [None, "", " \t\n", *own, *(f"{x} {shared} {y}" for x, y in zip(own[:5], own[5:10])), own[0], own[0], "a" * 1500, "ab " * 400]


def test_suffix_array_matches_sorting():
    pick = random.Random(1)
    for _ in range(500):
        text = [pick.randint(1, pick.randint(1, 4)) for _ in range(pick.randint(0, 30))] + [0]
        assert suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


@pytest.mark.parametrize("crowd", [16, 1])
def test_passages_match_brute_force(spark, monkeypatch, crowd):
    monkeypatch.setattr(passages, "CROWD", crowd)
    texts = made_up_texts()
    data = [(t or "").encode() for t in texts]
    times = Counter(d[i:i + 400] for d in data for i in range(len(d) - 399))
    for row in passages.attach_cleaned(documents(spark, texts)).collect():
        own = data[row.doc_id]
        gone = {k for i in range(len(own) - 399) if times[own[i:i + 400]] > 1 for k in range(i, i + 400)}
        assert bytes(row.cleaned.kept) == bytes(b for k, b in enumerate(own) if k not in gone)


def test_common_passages_in_different_places(spark):
    # Texts made up for the test: passages of about the least length in many contexts, some of which are shared too.
    pick = random.Random(6)
    word = lambda n: "".join(pick.choices("abcdefgh ", k=n))
    common = [word(n) for n in (390, 400, 401, 450, 800)]
    ends = [word(150) for _ in range(4)]
    texts = [word(pick.randint(0, 300)) + pick.choice(["", *ends]) + pick.choice(common) + pick.choice(["", *ends]) + word(pick.randint(0, 300)) for _ in range(150)]
    data = [t.encode() for t in texts]
    times = Counter(d[i:i + 400] for d in data for i in range(len(d) - 399))
    for row in passages.attach_cleaned(documents(spark, texts)).collect():
        own = data[row.doc_id]
        gone = {k for i in range(len(own) - 399) if times[own[i:i + 400]] > 1 for k in range(i, i + 400)}
        assert bytes(row.cleaned.kept) == bytes(b for k, b in enumerate(own) if k not in gone)


def test_word_windows_match_brute_force(spark):
    texts = made_up_texts()
    found = {r.doc_id: r.text for r in substrings.remove_repeats(documents(spark, texts)).collect()}
    seen = set()
    for key, text in enumerate(texts):
        words, gone = (text or "").encode().split(), set()
        for i in range(len(words) - 19):
            window = tuple(words[i:i + 20])
            gone |= set(range(i, i + 20)) if window in seen else set()
            seen.add(window)
        assert found[key] == b" ".join(w for k, w in enumerate(words) if k not in gone).decode()


def test_fingerprints_link_like_pairwise_comparison(spark):
    pick = random.Random(2)
    prints = [pick.getrandbits(63) for _ in range(20)]
    prints += [p ^ sum(1 << b for b in pick.sample(range(63), n)) for p in prints for n in (3, 4, 5)]
    group = {p: p for p in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (a ^ b).bit_count() <= 4:
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[a] == group[b] for a in prints for b in prints if (a ^ b).bit_count() <= 4):
            break
    found = {r.fingerprint: r.component for r in simhash.link_fingerprints(spark.createDataFrame([(p,) for p in prints], "p long")).collect()}
    assert all(found.get(p, p) == group[p] for p in prints)


def test_mix_respects_caps_and_repeats(spark):
    docs = spark.createDataFrame([(k, "a b c", s) for k, s in enumerate(["x"] * 20 + ["y"] * 20 + [None] * 5)], "doc_id long, text string, source string")
    rows = mixing.plan_copies(docs).collect()
    assert sorted(rows) == sorted(mixing.plan_copies(docs).collect())
    assert all(0 <= r.copies <= 2 and r.target <= 2 * r.source_size for r in rows)
    assert mixing.mix_sources(docs).count() == sum(r.copies for r in rows)


def test_quality_measures():
    assert quality.measure(b"a b c a b c\nx #\nx #\n") == (10, 10, 2, 3, 1, 6)
    assert quality.measure(b"") == (0, 0, 0, 0, 0, 0)


def test_archives_round_trip(spark, tmp_path):
    pages = [(1, "u", "é" * 90_000), (2, "bad\r\nuri", "x\r\n\r\nWARC/1.1"), (3, None, None), (4, "u", ""), (5, "u", "x\r\n\r\nWARC/1.1")]
    warc.write_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "archive"))
    found = {r.record_id: r for r in warc.read_archives(spark, str(tmp_path / "archive")).collect()}
    assert len(found) == 5 and all(r.valid for r in found.values())
    assert bytes(found["<urn:page:1>"].payload).decode() == "é" * 90_000
    assert found["<urn:page:2>"].refers_to == "<urn:page:5>" and found["<urn:page:3>"].refers_to == "<urn:page:4>"


def test_every_page_row_is_archived(spark, tmp_path):
    # Pages made up for the test; the long ones fill several segments.
    long, other = "é" * 90_000, "ab" * 80_000
    pages = [(1, "u", long), (1, "u", long), (2, "u", long), (2, "v", other), (None, "w", other + "c"), (None, None, None), (None, "x", "d"), (3, "y", "e")]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    found = jobs.archived_pages(spark, str(tmp_path)).collect()
    assert all(r.valid for r in found)
    stated = [(r.page_id, r.payload_bytes, r.payload_digest) for r in found]
    assert Counter(stated) == Counter((k, len((t or "").encode()), warc.payload_digest((t or "").encode())) for k, _, t in pages)
    assert Counter(r.record_type for r in found) == {"response": 6, "revisit": 2}
    assert all(r.refers_to == 2 for r in found if r.record_type == "revisit")


def test_vector_links_match_brute_force_where_cells_are_left_out(spark, monkeypatch):
    monkeypatch.setattr(vectors, "CELL_ROWS", 20)
    visits = []
    needed = vectors.needed_visits
    monkeypatch.setattr(vectors, "needed_visits", lambda *given: visits.append((needed(*given), len(given[1]) * len(given[2]))) or visits[-1][0])
    random = np.random.default_rng(8)
    centres = random.normal(size=(500, 32))
    rows = np.repeat(centres, 8, axis=0) + random.normal(scale=0.27, size=(4000, 32))
    unit = rows / np.linalg.norm(rows, axis=1)[:, None]
    expected = (unit @ unit.T >= 0.93).sum(axis=1) - 1
    table = spark.createDataFrame([(k, v, 0) for k, v in enumerate(rows.tolist())], "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: r.n_links for r in vectors.near_duplicates(table).collect()}
    assert visits[0][0] < visits[0][1]
    assert all(found[k] <= n for k, n in enumerate(expected))
    assert sum(found.values()) >= 0.9 * expected.sum() > 0


def test_vectors_that_cannot_link(spark):
    rows = [(1, [1.0, 0.0], 0), (2, [2.0, 0.01], 0), (3, [1.0, 0.0], 1), (4, [0.0, 0.0], 0), (5, None, 0), (6, [float("nan"), 1.0], 0), (7, [1.0, 0.0], None), (8, [1.0, 0.0], 0)]
    found = {r.vec_id: (r.n_links, r.component_id) for r in vectors.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    assert found == {1: (2, 1), 2: (2, 1), 8: (2, 1), **{k: (0, k) for k in (3, 4, 5, 6, 7)}}


def test_very_long_page_and_plain_archive(spark, tmp_path):
    # Made-up text; segments end within its two-byte letters.
    page = "aé ü\r\n" * 1_500_000
    warc.write_pages(spark.createDataFrame([(1, "u", page)], "page_id long, url string, html string"), str(tmp_path / "packed"))
    (tmp_path / "plain").mkdir()
    (tmp_path / "plain" / "pages.warc").write_bytes(b"\r\n\r\n".join(warc.page_records("short", "v", b"\xff\x00", None) + warc.page_records("next", "v", b"", None)))
    long, = warc.read_archives(spark, str(tmp_path / "packed")).collect()
    assert long.valid and bytes(long.payload).decode() == page
    plain = {r.record_id: (bytes(r.payload), r.valid) for r in warc.read_archives(spark, str(tmp_path / "plain")).collect()}
    assert plain == {"<short>": (b"\xff\x00", True), "<next>": (b"", True)}


def test_visits_do_not_depend_on_how_many_cells_are_ranked_at_once(monkeypatch):
    rows = np.random.default_rng(1).normal(size=(500, 8))
    rows /= np.linalg.norm(rows, axis=1)[:, None]
    at_once = vectors.needed_visits(rows, rows[:6, :4], rows[6:12, 4:], 0.93)
    monkeypatch.setattr(vectors, "RANKED_CELLS", 100)
    assert vectors.needed_visits(rows, rows[:6, :4], rows[6:12, 4:], 0.93) == at_once
