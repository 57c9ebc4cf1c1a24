"""The filter audit against filters applied one after the other, on rows made up for the test."""

import re
from itertools import permutations

import pytest

from siteledger.llm import filter_audit

WORDS = [f"w{i}" for i in range(300)]
LONG = " ".join(WORDS[:150])
ROWS = [
    (1, LONG, "en"), (2, LONG, "en"), (3, LONG, "de"), (4, LONG + " $", "en"), (5, LONG.upper(), "en"), (6, " ".join(WORDS[:10]), None),
    (7, " ".join(WORDS[:10]), ""), (8, None, "en"), (9, "", "de"), (10, " ".join(WORDS[:60] * 3), "en"), (11, "A|B " * 200, "fr"),
    (12, "é" * 9 + "A", "fr"), (13, " ".join(WORDS[:120]), "fr"), (None, LONG, "en"), (None, "only here", "en"), (4, LONG + " $", "en"),
]
LABELS = [(1, 1, 0), (2, 1, 1), (3, 0, 1), (4, None, 1), (5, 1, None), (10, 1, 0), (10, 0, 1), (99, 1, 1), (None, 1, 1)]


def fails(i):
    doc_id, text, _ = ROWS[i]
    text = text or ""
    w = re.findall(r"[^\x20\x09-\x0D]+", text)
    same = [r[0] for r in ROWS if (r[1] or "") == text]
    smaller = [x for x in same if x is not None and (doc_id is None or x < doc_id)]
    return {
        "A": len(w) < 100, "B": 100 * len(set(w)) < 80 * len(w), "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
        "D": bool(re.search(r"[#$%&*|]", text)), "E": bool(smaller),
    }


def expected():
    out, failed = {}, [fails(i) for i in range(len(ROWS))]
    good = {d for d, q, _ in LABELS if q == 1 and d is not None}
    toxic = {d for d, _, t in LABELS if t == 1 and d is not None}
    for part in {r[2] or "" for r in ROWS}:
        own, removed_by = [i for i, r in enumerate(ROWS) if (r[2] or "") == part], dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = own
            for step, f in enumerate(order, 1):
                gone = [i for i in left if failed[i][f]]
                left = [i for i in left if not failed[i][f]]
                removed_by[f] += len(gone)
                out[part, "".join(order), step] = [
                    len(left), len(gone), sum(failed[i][f] for i in own) - len(gone), sum(failed[i][f] and sum(failed[i].values()) == 1 for i in own),
                    sum(ROWS[i][0] in good for i in gone), sum(ROWS[i][0] in toxic for i in gone),
                ]
        for order in permutations("ABCDE"):
            for step, f in enumerate(order, 1):
                out[part, "".join(order), step].append(removed_by[f])
    return out


@pytest.fixture(scope="module")
def tables(spark):
    docs = spark.createDataFrame([(*r, "x", 1) for r in ROWS], "doc_id long, text string, lang string, part string, mark int")
    return docs.repartition(3), spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")


def test_all_orders_match_filters_applied_in_turn(tables, monkeypatch):
    monkeypatch.setattr(filter_audit, "PARTS", 2)  # sums of a task leave it in several pieces
    got = {(r.part, r.filter_order, r.step): [r[c] for c in filter_audit.COUNTS] for r in filter_audit.audit(*tables).collect()}
    assert got == expected()


def test_without_documents_or_labels(tables):
    docs, labels = tables
    assert filter_audit.audit(docs.limit(0), labels).count() == 0
    rows = filter_audit.audit(docs, labels.limit(0)).collect()
    assert len(rows) == 4 * 600 and not any(r.good_lost or r.toxic_lost for r in rows)


def test_sums_of_large_counts_stay_apart():
    wide = filter_audit.packed()
    total = sum(w * 10**15 for w in wide)
    assert (filter_audit.unpacked(filter_audit._bytes(total)) == filter_audit.outcomes().astype("int64").sum(0) * 10**15).all()
