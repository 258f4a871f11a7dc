"""Near duplicates, decontamination and vectors against brute force on small rows."""

import random
import re
from itertools import combinations

import numpy as np
import pytest

from tickbar.llm import decontamination, embeddings
from tickbar.llm.decontamination import contamination, drop_contaminated, remove_spans
from tickbar.llm.embeddings import near_duplicate_vectors
from tickbar.llm.near_duplicates import near_duplicates


def smallest_reachable(ids, links):
    label = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return label


def grams(text):
    words = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_equal_brute_force(texts):
    rng = random.Random(3)
    vocabulary = [f"w{k}" for k in range(300)]
    base = [[rng.choice(vocabulary) for _ in range(n)] for n in (60, 60, 200, 35)]
    rows = [None, "", " \n\t", "one two", "One TWO", "one two three four five", "é É", "x" * 50_000]
    for words in base:
        for edits in range(12):  # from copies to texts just below the limit
            copy = list(words)
            for _ in range(edits // 2):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            rows.append(" ".join(copy))
    sets = {k: grams(t) for k, t in enumerate(rows)}
    links = [(a, b) for a, b in combinations(sets, 2)
             if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    want = smallest_reachable(sets, links)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(texts(rows)).collect()}
    assert got == {k: (len(s), want[k]) for k, s in sets.items()}
    assert near_duplicates(texts([])).count() == 0


def test_benchmark_windows_are_found_and_removed(spark, texts):
    passage = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda"
    items = spark.createDataFrame([("b", passage), ("a", "Tiny item"), ("b", passage), ("c", None), ("d", "...")],
                                  "item_id string, text string")
    docs = texts([f"Before {passage.upper().replace(' ', ', ')} after", passage[:-7], "a tiny, item", "tiny other item",
                  None, ""])
    got = {r.doc_id: (r.n_words, r.spans, r["items"]) for r in contamination(docs, items).collect()}
    assert got == {0: (13, [1, 12], ["b"]), 1: (10, [0, 10], ["b"]), 2: (3, [1, 3], ["a"]), 3: (3, [], []),
                   4: (0, [], []), 5: (0, [], [])}
    assert sorted(r.doc_id for r in drop_contaminated(docs, items).collect()) == [3, 4, 5]
    cut = {r.doc_id: r.text for r in remove_spans(contamination(docs, items)).collect()}
    assert cut[0] == "Before  after" and cut[2] == "a " and cut[3] == "tiny other item" and cut[4] is None
    assert contamination(docs, items.limit(0)).where("size(spans) > 0").count() == 0


def test_benchmark_hits_of_neighbouring_texts_stay_apart(spark, texts):
    passage = "alpha beta gamma delta epsilon zeta eta theta iota kappa"
    items = spark.createDataFrame([("b", passage), ("a", "tiny item")], "item_id string, text string")
    docs = texts([passage, passage, "tiny item", None, "a tiny item", f"{passage} x", "tiny item tiny item"]).coalesce(1)
    got = {r.doc_id: r.spans for r in contamination(docs, items).collect()}
    assert got == {0: [0, 10], 1: [0, 10], 2: [0, 2], 3: [], 4: [1, 3], 5: [0, 10], 6: [0, 4]}
    assert [r.doc_id for r in drop_contaminated(docs, items).collect()] == [3]


@pytest.mark.parametrize("limit", [decontamination.BROADCAST_BYTES, 300])
def test_contamination_equals_brute_force(spark, texts, monkeypatch, limit):
    """Short alphabets make many equal windows; a small limit takes several scans."""
    monkeypatch.setattr(decontamination, "BROADCAST_BYTES", limit)
    rng = np.random.default_rng(3)
    items = [(f"i{k % 9}", " ".join(rng.choice(["a", "B", "é"], n))) for k, n in enumerate([0, 1, 2, 3, 4, 4, 5, 7, 9, 12, 12])]
    items[1] = ("i1", "rare")
    docs = [", ".join(rng.choice(["A", "b", "é", "x", "x2"], n)) for n in rng.integers(0, 40, 60)]
    want = {}
    for k, doc in enumerate(docs):
        words, hit, found = doc.lower().split(", ") if doc else [], set(), set()
        for name, text in items:
            item = text.lower().split()
            size = min(3, len(item))
            windows = {tuple(item[i:i + size]) for i in range(len(item) - size + 1)} if size else set()
            for i in range(len(words)):
                if tuple(words[i:i + size]) in windows:
                    hit.update(range(i, i + size))
                    found.add(name)
        want[k] = (len(words), hit, sorted(found))
    table = spark.createDataFrame(items, "item_id string, text string")
    got = {r.doc_id: (r.n_words, {w for a, z in zip(r.spans[::2], r.spans[1::2]) for w in range(a, z)}, r["items"])
           for r in contamination(texts(docs), table, 3).collect()}
    assert got == want and any(found for _, _, found in want.values())


def test_vectors_link_as_in_brute_force(spark):
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((12, 16))
    vectors = [c + rng.standard_normal(16) * scale for c in centres for scale in (0.1, 0.15, 0.2, 0.25, 0.3) for _ in range(6)]
    rows = [(k, [float(x) for x in v]) for k, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] * 16, [1.0, 2.0]]
    rows += [(1000 + k, v) for k, v in enumerate(odd)] + [(2000, rows[0][1])]
    good = {k: np.array(v) / np.linalg.norm(v) for k, v in rows if k < 1000 or k == 2000}
    links = [(a, b) for a, b in combinations(good, 2) if good[a] @ good[b] >= 0.95]
    label = smallest_reachable([k for k, _ in rows], links)
    want = {k: (sum(k in pair for pair in links), label[k], label[k] == k) for k, _ in rows}
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_duplicate_vectors(table).collect()}
    assert links and got == want


def test_vectors_meet_in_code_slices(spark, monkeypatch):
    """Many small buckets, cut into parts: links at and above the threshold are found once each, and none below it."""
    monkeypatch.setattr(embeddings, "CELL", 20)
    monkeypatch.setattr(embeddings, "BLOCK", 30)
    rng = np.random.default_rng(4)
    base = rng.standard_normal((400, 32))
    vectors = np.concatenate([base, base + rng.standard_normal(base.shape) * 0.3, base[:1] + rng.standard_normal((200, 32)) * 0.1])
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    want = (units @ units.T >= 0.95).sum(axis=1) - 1
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {r.vec_id: r.n_links for r in near_duplicate_vectors(table).collect()}
    got = np.array([found[k] for k in range(len(vectors))])
    assert embeddings.slices_for(len(vectors), 0.95)[1] == 6
    assert (got <= want).all() and got.sum() >= 0.995 * want.sum() and want[:400].sum() > 200


def test_vectors_of_every_length_are_compared(spark):
    rows = [(1, [1.0, 2.0]), (2, [2.0, 4.1]), (3, [1.0, 2.0, 0.0]), (4, [1.0, 2.0, 0.1]), (4, [1.0, 2.0, 0.1]), (5, [1.0]), (None, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = sorted((r.vec_id or 0, r.n_links, r.component_id) for r in near_duplicate_vectors(table).where("vec_id is not null").collect())
    assert got == [(1, 1, 1), (2, 1, 1), (3, 1, 3), (4, 1, 3), (4, 1, 3), (5, 0, 5)]
    assert near_duplicate_vectors(table.limit(0)).count() == 0


def test_a_third_of_the_vectors_identical(spark):
    rng = np.random.default_rng(9)
    same = rng.standard_normal(16)
    vectors = [same] * 100 + [same + rng.standard_normal(16) * 0.05 for _ in range(20)] + list(rng.standard_normal((180, 16)))
    units = np.array([v / np.linalg.norm(v) for v in vectors])
    links = (units @ units.T >= 0.95).sum(axis=1) - 1
    table = spark.createDataFrame([(k, [float(x) for x in v]) for k, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    assert {r.vec_id: r.n_links for r in near_duplicate_vectors(table).collect()} == dict(enumerate(links.tolist()))
