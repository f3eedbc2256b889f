"""The audit of filters against running every order of them over the documents."""

import re
from collections import defaultdict
from itertools import permutations

from corater.llm import filteraudit
from corpus_rows import docs, frame, nothing, rows


def fails(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {letter for letter, bad in {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
        "D": re.search(r"[#$%&*|]", text) is not None}.items() if bad}


def replayed(rows, labels):
    """Every order, document by document."""
    first, parts = {}, defaultdict(list)
    for i, text, *_ in rows:
        if i is not None:
            first[text or ""] = min(i, first.get(text or "", i))
    good, toxic = ({i for i, *marks in labels if i is not None and marks[k] == 1} for k in (0, 1))
    for i, text, _, source in rows:
        copy = i is not None and first[text or ""] < i
        parts[source or ""].append((i, fails(text or "") | ({"E"} if copy else set())))
    out, share = {}, defaultdict(int)
    for part, members in parts.items():
        for order in permutations("ABCDE"):
            left = members
            for step, letter in enumerate(order, 1):
                gone = [d for d in left if letter in d[1]]
                left = [d for d in left if letter not in d[1]]
                share[part, letter] += len(gone)
                out[part, "".join(order), step] = (
                    len(left), len(gone), sum(letter in f for _, f in members) - len(gone), sum(f == {letter} for _, f in members),
                    sum(i in good for i, _ in gone), sum(i in toxic for i, _ in gone))
    return {k: (*v, share[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def test_every_order_as_replayed(spark, rows):
    long = " ".join(f"word{i}" for i in range(250))
    more = [(2000, long), (2001, long), (2001, long), (1999, long + " #"), (2003, "A " * 300), (None, long), (None, None), (2004, long.upper())]
    table = [(i, text, None, (None, "", "a", "b")[k % 4]) for k, (i, text) in enumerate(rows + more)]
    labels = [(i, k % 3 % 2, k % 2) for k, (i, _) in enumerate(rows) if k % 4] + [(2001, None, 1), (2001, 1, None), (None, 1, 1), (77777, 1, 1)]
    audit = filteraudit.interaction_audit(filteraudit.failures(frame(spark, table)),
                                          spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    found = [tuple(r) for r in audit.collect()]
    assert len(found) == 3 * 600
    assert {r[:3]: r[3:] for r in found} == replayed(table, labels)


def test_no_documents_no_parts(spark, nothing):
    labels = spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int")
    assert filteraudit.interaction_audit(filteraudit.failures(nothing), labels).count() == 0
