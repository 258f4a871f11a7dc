"""Ranked search against scoring every document for every query."""

import math
import random
import re
from collections import Counter

import numpy as np

from tickbar.llm import ranked_search as search

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]


def expected(docs, items, most=10):
    counts = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    n_docs, total = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    held = Counter(term for _, c in counts for term in c)
    out = []
    for item_id, text in items:
        scored = []
        for doc_id, c in counts:
            m = 100 - 90 + (90 * c.total() * n_docs) // total if total else 0
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1)))
                        * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in set(terms(text)) if c[t])
            if score > 0 and doc_id is not None:
                scored.append((-score, doc_id))
        out += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scored)[:most], 1)]
    return sorted(out, key=str)


def test_ranking_equals_scoring_everything(spark, texts, monkeypatch):
    rng = random.Random(4)
    words = [f"w{k}" for k in range(150)] + ["É", "é", "Don't", "x_y", "42"]

    def text(n):
        return rng.choice([" ", ", ", "\n"]).join(rng.choice([str, str.upper])(words[int(len(words) * rng.random() ** 3)]) for _ in range(n))

    docs = [text(rng.randrange(1, 80)) for _ in range(300)]
    docs += docs[:40] + [None, "", "...", "w1 " * 20_000]   # copies tie
    items = [(k % 25, text(rng.randrange(1, 40))) for k in range(30)] + [(None, None), (50, "absent words only"), (51, "W1 w1")]
    table = texts(docs).union(spark.createDataFrame([(None, "w1 w2 w3", "x")], "doc_id long, text string, score string"))
    queries = spark.createDataFrame([(*i, 0) for i in items], "item_id long, text string, doc_id int")
    want = expected([*enumerate(docs), (None, "w1 w2 w3")], items)
    assert sorted(map(tuple, search.ranked_search(table, queries).collect()), key=str) == want
    monkeypatch.setattr(search, "BLOCK_TERMS", 200)         # several scans
    monkeypatch.setattr(search, "BLOCK_SCORES", 5_000)      # few documents at once
    assert sorted(map(tuple, search.ranked_search(table, queries).collect()), key=str) == want


def test_shared_sums_add_less_and_equal_plain_sums():
    rng = random.Random(5)
    topics = [rng.sample(range(200), 12) for _ in range(6)]
    queries = [set(rng.choice(topics) + rng.choice(topics) + rng.sample(range(200), 3)) for _ in range(60)] + [set()]
    plan = search.share_sums(queries, 200)
    scores = np.random.default_rng(5).integers(0, 1000, (200, 7))
    assert (plan.evaluate(scores) == [scores[sorted(q)].sum(axis=0) for q in queries]).all()
    assert len(plan.pairs) + sum(map(len, plan.queries)) < sum(map(len, queries)) / 3


def test_nothing_to_search(spark, texts):
    queries = spark.createDataFrame([(1, "word")], "item_id long, text string")
    assert search.ranked_search(texts([]), queries).count() == 0
    assert search.ranked_search(texts([None, "?"]), queries).count() == 0
    assert search.ranked_search(texts(["word"]), queries.limit(0)).count() == 0
    assert search.ranked_search(texts(["word"]), queries).collect()[0].rank == 1
