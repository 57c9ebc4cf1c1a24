"""Token links against whole-text encodings by both libraries, on texts made up for the test."""

import os
from collections import Counter, defaultdict
from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from siteledger.llm import alignment, words
from siteledger.llm.pieces import piece_encoder

FOLDER = os.environ.get("TOKENIZER_DIR", "")
A, B = (os.path.join(FOLDER, f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
pytestmark = pytest.mark.skipif(not os.path.exists(B), reason="TOKENIZER_DIR names no tokenizer files")
PARTS = st.sampled_from(["the", " ", "  ", "\n", "\t", "\r\n", " of", "don't", "É", " ", "漢", "12", "...", "<|endoftext|>", "<s>", "<0x41>", "x", "😀", "\x00", "Straße", "_", "ﬁ"])
TEXTS = [
    "The crane lifts the wall. The crane stops.", "Der Kran hebt die Wände über Straßen", None, "", " ", "x ", "a▁b", "漢字 😀", "<|endoftext|> <s>", "\n\nline\n  two\t",
    "internationalisation of understatements", "The crane lifts the wall. The crane stops.", "aaaa aaaaaaaaa aaaaaaaaaaaaaaa" * 20, "The wall " * 3000, "1234567 $12,50 (Überstunden)",
]


@settings(deadline=None, max_examples=300)
@given(texts=st.lists(st.lists(PARTS, max_size=12).map("".join), min_size=1, max_size=6))
def test_pieces_give_the_ids_of_whole_texts(texts):
    e = piece_encoder(B)
    for p in words.portions(pa.array([f" {t}" if t else "" for t in texts], pa.string())):
        ids, first = e.encode(p)
        assert [ids[i : j - 1].tolist() for i, j in zip(first, first[1:])] == e.model.encode(texts[p.row : p.row + p.n])


def groups(text):
    """Groups of A and B ids, from the bytes of every token."""
    s = alignment.sides(A, B)
    if not text:
        return []
    a = alignment.encoder(A, False).tokenizer.encode(f" {text}", add_special_tokens=False).ids
    b = piece_encoder(B).model.encode(text)
    spelt = [[side.texts[i].as_py() for i in ids] for side, ids in ((s.a, a), (s.b, b))]
    if any(b"".join(x) != f" {text}".encode() for x in spelt):
        return []
    out, i, j = [], 0, 0
    while i < len(a):
        own, other, x, y = [a[i]], [b[j]], len(spelt[0][i]), len(spelt[1][j])
        i, j = i + 1, j + 1
        while x != y:
            if x < y:
                own, x, i = [*own, a[i]], x + len(spelt[0][i]), i + 1
            else:
                other, y, j = [*other, b[j]], y + len(spelt[1][j]), j + 1
        out.append((own, other))
    return out


@pytest.mark.parametrize("frequent", [alignment.FREQUENT, 20, 0])
def test_links_match_those_of_whole_texts(spark, monkeypatch, frequent):
    monkeypatch.setattr(alignment, "FREQUENT", frequent)
    docs = spark.createDataFrame([(i, t, "mine", 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, same string, n_a int").repartition(3)
    each, table = alignment.alignment(docs, A, B)
    all_ = [groups(t) for t in TEXTS]
    linked = [Counter((a, b) for x, y in g for a in x for b in y) for g in all_]
    count = Counter(pair for n in linked for pair in n)
    best = defaultdict(int)
    for (a, _), n in count.items():
        best[a] = max(best[a], n)
    got = {r.doc_id: r for r in each.collect()}
    assert len(got) == len(TEXTS) and not got[6].n_a and got[8].n_a and got[13].n_links
    for i, (g, n) in enumerate(zip(all_, linked)):
        text = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in g)
        want = (sum(len(x) for x, _ in g), sum(len(y) for _, y in g), len(g), n.total(), sum(k for p, k in n.items() if count[p] == best[p[0]]), sum(k * count[p] for p, k in n.items()))
        assert (got[i].n_a, got[i].n_b, got[i].n_groups, got[i].n_links, got[i].n_best, got[i].count_sum) == want
        assert got[i].groups_sha256 == (sha256(text.encode()).hexdigest() if g else "")
    assert {(r.a, r.b): r["count"] for r in table.collect()} == count


def test_without_documents(spark):
    each, table = alignment.alignment(spark.createDataFrame([], "doc_id long, text string"), A, B)
    assert each.count() == table.count() == 0
