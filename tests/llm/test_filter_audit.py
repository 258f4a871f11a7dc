"""The filter audit against counting document by document."""

import re
from collections import Counter
from itertools import permutations

from tickbar.llm.filter_audit import filter_audit

DOCS = "doc_id long, text string, lang string, part string"
LABELS = "doc_id long, quality int, toxic int, text string"


def fails(row, rows):
    text = row[1] or ""
    words = re.findall(r"[^ \t-\r]+", text)
    return {letter for letter, bad in {
        "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": re.search(r"[#$%&*|]", text),
        "E": row[0] is not None and any(o[0] is not None and o[0] < row[0] and (o[1] or "") == text for o in rows),
    }.items() if bad}


def expected(rows, labels):
    good, toxic = ({r[0] for r in labels if r[k] == 1} for k in (1, 2))
    out = {}
    for part in {r[2] or "" for r in rows}:
        docs = [(r[0], fails(r, rows)) for r in rows if (r[2] or "") == part]
        shapley = Counter()
        for order in map("".join, permutations("ABCDE")):
            left = docs
            for step, letter in enumerate(order, 1):
                gone = [d for d in left if letter in d[1]]
                left = [d for d in left if letter not in d[1]]
                shapley[letter] += len(gone)
                failing = [d for d in docs if letter in d[1]]
                out[part, order, step] = [len(left), len(gone), len(failing) - len(gone),
                                          sum(d[1] == {letter} for d in docs),
                                          sum(d[0] in good for d in gone), sum(d[0] in toxic for d in gone)]
        for (p, order, step), counts in out.items():
            if p == part:
                counts.append(shapley[order[step - 1]])
    return out


def test_audit_equals_counting_documents(spark):
    plain = " ".join(f"w{k}" for k in range(120))
    rows = [(1, plain, "en"), (2, plain, "en"), (3, plain, "de"), (4, plain + " #", "en"), (5, None, "en"), (6, "", None),
            (7, "ÀÉ É", ""), (8, "LOUD " * 150, "en"), (9, "é " * 150, "de"), (10, "x" * 30_000 + " %", None),
            (11, plain.upper(), "en"), (12, plain.replace(" ", "\u00a0"), "en"), (2, plain, "en"), (None, plain, "en"),
            (None, plain, "en"), (13, "a\x0bb\x1cc", "fr")]
    labels = [(1, 1, 0), (2, 1, 1), (4, 0, 1), (5, 1, None), (8, None, 1), (99, 1, 1), (None, 1, 1)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], DOCS)
    got = {(r[0], r[1], r[2]): list(r[3:]) for r in
           filter_audit(docs, spark.createDataFrame([(*r, "x") for r in labels], LABELS)).collect()}
    assert got == expected(rows, labels)


def test_no_documents_and_no_labels(spark):
    labels = spark.createDataFrame([], LABELS)
    assert filter_audit(spark.createDataFrame([], DOCS), labels).count() == 0
    one = filter_audit(spark.createDataFrame([(1, None, None, None)], DOCS), labels)
    assert one.count() == 600 and {r.removed for r in one.where("step = 1 and filter_order like 'A%'").collect()} == {1}
