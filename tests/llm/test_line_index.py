"""Line dedup against a plain loop, while documents come and go."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from tickbar.llm.cuckoo import CuckooFilter
from tickbar.llm.line_index import LineIndex, drop_repeated_lines


def key(line):
    line = re.sub("[A-Z]", lambda m: m[0].lower(), re.sub(r"^[ \t-\r]+|[ \t-\r]+$", "", line))
    return line if len(line) >= 10 else None


def expected(docs):
    held = {}
    for doc_id, text in sorted(docs.items()):
        for line in (text or "").split("\n"):
            held.setdefault(key(line), doc_id)
    out = {}
    for doc_id, text in docs.items():
        lines = (text or "").split("\n")
        kept = [line for line in lines if key(line) is None or held[key(line)] == doc_id]
        out[doc_id] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    return out


def test_filter_counts_what_was_added_and_not_removed():
    rng = np.random.default_rng(1)
    keys = [k.tobytes() for k in rng.integers(0, 2**63, (5000, 2))]
    counts = Counter()
    sieve = CuckooFilter.for_keys(1000)   # too few slots: it has to grow
    for _ in range(12):
        change = [keys[k] for k in rng.integers(0, 3000, 2000)]
        sieve.add(change)
        counts.update(change)
        gone = [k for k in set(change[:1500]) if counts[k]]
        sieve.remove(gone)
        counts.subtract(gone)
        sieve = CuckooFilter.from_bytes(sieve.table.tobytes(), sieve.table.shape[1])
        found, exact = sieve.count(keys), np.array([counts[k] for k in keys])
        assert (found >= exact).all() and (found > exact).mean() < 0.01
        assert (sieve.table != 0).sum() == sum(counts.values())


@pytest.fixture()
def apply(spark, scratch):
    """Compare the index with the loop after each change."""
    index = LineIndex(spark, scratch)

    def check(docs):
        table = spark.createDataFrame([(k, t, "x") for k, t in docs.items()], "doc_id long, text string, key string")
        got = {r.doc_id: tuple(r)[1:] for r in drop_repeated_lines(table, index.repeats()).collect()}
        assert got == expected(docs)

    return index, check


def test_lines_come_back_when_their_holder_leaves(spark, apply):
    index, check = apply
    rng = random.Random(2)
    lines = [f"line number {k} of the pool" for k in range(60)] + ["short", "", "  ", "ÀÉÎÕÜ", "àéîõüàéîõü", "ÀÉÎÕÜÀÉÎÕÜ", "x" * 20_000]
    docs = {k: "\n".join(rng.choice(["", " ", "\t"]) + rng.choice([str, str.upper])(rng.choice(lines))
                         for _ in range(rng.randrange(12))) for k in range(0, 80, 2)}
    docs |= {200: None, 202: "the very same line\nThe Very Same Line \r\nother text", 204: "the very same line"}

    def table(part):
        return spark.createDataFrame(list(part.items()), "doc_id long, text string")

    index.add(table(docs), 1)
    check(docs)
    late = {k: docs[k - 1] for k in range(1, 40, 2)} | {-5: "the very same line"}
    index.add(table(late), 2)
    docs |= late
    check(docs)
    gone = [0, 1, 2, 3, 10, 12, -5, 202, 999]
    index.remove(spark.createDataFrame([(k,) for k in gone], "doc_id long"), 3)
    docs = {k: t for k, t in docs.items() if k not in gone}
    check(docs)
    index.remove(spark.createDataFrame([(4,)], "doc_id long"), 3)   # the number says that it is done
    index.add(table({4: docs[4]}), 5)                               # and a document may be added twice
    check(docs)
    with pytest.raises(ValueError):
        index.add(table(docs), 4)


def test_empty_index_and_rows_without_an_id(spark, apply):
    index, check = apply
    index.add(spark.createDataFrame([], "doc_id long, text string"), 0)
    check({1: "never indexed, never dropped"})
    rows = spark.createDataFrame([(None, "a line without a document"), (7, "a line without a document")], "doc_id long, text string")
    index.add(rows, 1)
    assert index.repeats().count() == 0
    assert [r.n_dropped for r in drop_repeated_lines(rows, index.repeats()).collect()] == [0, 0]
