"""Every corpus job against a brute-force version on small rows made up for the test, odd ones included."""

import math
import os
import re
from collections import Counter

import numpy as np
import pytest

from siteledger.llm import decontamination, language_model, line_dedup, main_text, near_duplicates, packing, quality, rans, token_files, toxicity, warc

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
needs_tokenizer = pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="TOKENIZER_DIR names no tokenizer files")
RANDOM = np.random.default_rng(5)
VOCABULARY = [f"{a}{b}" for a in "brick slab crane Mörtel über wall".split() for b in "abcdefgh"]


def prose(n):
    return " ".join(RANDOM.choice(VOCABULARY, n))


BASE = prose(120)
NEAR = BASE.split()
NEAR[60] = "changed"
PASSAGE = "\n".join(prose(14) for _ in range(6))
TEXTS = [
    BASE, BASE, " ".join(NEAR), re.sub("[a-z]+", lambda m: m[0].upper(), BASE), prose(300), prose(80), None, "", "  \n\t ", "one", "ONE", "one two",
    f"{prose(70)}\n{PASSAGE}\n{prose(70)}", f"{prose(60)}\n{PASSAGE}\n{prose(90)}", "x " * 5000, "#*$ %&| <> " * 30, "漢字 é 😀\n" * 60, prose(9000),
]


def low(t):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), t or "")


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "mine", 1) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, (None, BASE, "mine", 1), (4, TEXTS[4], "mine", 1)], "doc_id long, text string, gone string, hits int")


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def test_quality_counts_and_filter(spark, docs, empty):
    labels = spark.createDataFrame([(i, int(i < 6)) for i in range(18)] + [(None, 1), (3, None)], "doc_id long, quality int")
    model = quality.fit(docs, labels)
    got = quality.verdicts(docs, model).collect()
    assert len(got) == docs.count()
    for r in got:
        if r.doc_id is None:
            continue
        t = TEXTS[r.doc_id] or ""
        w = re.findall(r"[^\x20\x09-\x0D]+", t)
        c, covered, seen, again = Counter(zip(w, w[1:], w[2:])), set(), set(), 0
        for k in range(len(w) - 2):
            covered |= {k, k + 1, k + 2} if c[tuple(w[k : k + 3])] > 1 else set()
        for line in t.split("\n"):
            if re.search(r"[^\x20\x09-\x0D]", line):
                again += line in seen
                seen.add(line)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t)), again, len(covered))
        assert r.base_failed == (len(w) < 50 or 100 * len(covered) > 50 * len(w))
    assert quality.kept(docs, model).columns == docs.columns
    assert quality.kept(docs, model).count() == sum(r.kept for r in got)
    assert quality.verdicts(empty, quality.fit(empty, labels)).count() == 0


def test_benchmark_passages(spark, docs, empty):
    items = [(1, " ".join(TEXTS[4].split()[20:50])), (2, "ONE, two!"), (3, None), (4, ""), (None, " ".join(TEXTS[5].split()[:12])), (2, "one two")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    for r in decontamination.contamination(docs, benchmark).where("doc_id IS NOT NULL").collect():
        w, hit, of = found.findall(low(TEXTS[r.doc_id])), set(), set()
        for item, text in items:
            x = found.findall(low(text))
            m = min(10, len(x))
            for i in range(len(x) - m + 1) if m else ():
                for k in range(len(w) - m + 1):
                    if w[k : k + m] == x[i : i + m]:
                        hit |= set(range(k, k + m))
                        of |= {item} - {None}
        assert r.n_words == len(w)
        assert {k for h in r.hits or () for k in range(h.start, h.start + h["size"])} == hit
        assert set(r["items"] or ()) == of
    clean = decontamination.clean(docs, benchmark)
    assert clean.columns == docs.columns and {4, 5, 11}.isdisjoint(r.doc_id for r in clean.collect())
    assert decontamination.clean(docs, benchmark.limit(0)).count() == docs.count()
    assert decontamination.contamination(empty, benchmark).count() == 0


def test_near_duplicates(docs, empty):
    got = near_duplicates.groups(docs).collect()
    ids = {r.doc_id: r.component_id for r in got if r.doc_id is not None}
    assert [ids[i] for i in range(18)] == [0, 0, 0, 0, 4, 5, 6, 7, 8, 9, 9, 11, 12, 13, 14, 15, 16, 17]
    kept = near_duplicates.deduplicated(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 4, 5, 6, 7, 8, 9, 11, 12, 13, 14, 15, 16, 17]
    assert near_duplicates.groups(empty).count() == 0


def test_links_across_components(spark):
    """Blocks of a bucket find a link for every pair of components that a brute-force comparison joins."""
    rng = np.random.default_rng(5)
    base = rng.integers(1, 2**63, 120, dtype=np.uint64)
    sets = [np.unique(np.concatenate([base[rng.random(120) > 0.1], rng.integers(1, 2**63, 5, dtype=np.uint64)])) for _ in range(60)]
    full = spark.createDataFrame([(i, bytearray(e.tobytes())) for i, e in enumerate(sets)], "node long, elements binary")
    placed = spark.createDataFrame([(bucket, i, len(e), i) for bucket in (1, 2) for i, e in enumerate(sets)], "bucket long, node long, size long, root long")

    def joined(links):
        root = list(range(len(sets)))
        for a, b in links:
            root = [root[a] if r == root[b] else r for r in root]
        return {frozenset(i for i, r in enumerate(root) if r == own) for own in root}

    share = lambda a, b: len(np.intersect1d(a, b)) / len(np.union1d(a, b))
    close = [(i, j) for i in range(60) for j in range(i) if share(sets[i], sets[j]) >= 0.8]
    assert 1 < len(joined(close)) < 60
    for together in (near_duplicates.TOGETHER, 1000):  # one block, and several
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(near_duplicates, "TOGETHER", together)
            links = [tuple(r) for r in near_duplicates.across(placed, full).collect()]
        assert {tuple(sorted(x, reverse=True)) for x in links} <= set(close)
        assert joined(links) == joined(close)


def test_sketches_estimate_similarity():
    a = RANDOM.integers(1, 2**63, 2000, dtype=np.uint64)
    for shared in (200, 1000, 1800):
        b = np.concatenate([a[:shared], RANDOM.integers(1, 2**63, 2000 - shared, dtype=np.uint64)])
        s = near_duplicates.sketch(np.concatenate([a, b]), np.repeat([0, 1], 2000), 2)
        n = np.array([2000.0])
        assert abs(near_duplicates.similarity(s[:1], s[1:], n, n)[0] - shared / (4000 - shared)) < 0.13
        union = near_duplicates.sketch(np.unique(np.concatenate([a, b])), np.zeros(4000 - shared, int), 1)
        assert (np.maximum(s[0], s[1]) == union[0]).all()


def test_shared_passages(docs, empty):
    got = {r.doc_id: r for r in line_dedup.deduplicated(docs).collect() if r.doc_id is not None}
    assert got[6].text is None and got[7].text == "" and got[5].text == TEXTS[5] and got[12].text == TEXTS[12]
    assert len(set(PASSAGE.split("\n")) & set(got[13].text.split("\n"))) <= 3
    assert set(TEXTS[13].split("\n")) - set(PASSAGE.split("\n")) <= set(got[13].text.split("\n"))
    assert got[1].text == "" and got[0].text == BASE and got[0].gone == "mine"
    assert line_dedup.deduplicated(empty).count() == 0


def test_shared_passages_go_whole(spark):
    # Short lines made up for the test; what stands around the passage differs each time.
    passage = [prose(4) for _ in range(8)]
    rows = [(i, "\n".join([prose(5), prose(3), *passage, prose(2), prose(6)])) for i in range(12)]
    rows += [(50, "\n".join(["brick"] * 40)), (51, "\n".join([prose(9), passage[0], prose(9)]))]
    got = {r.doc_id: r.text for r in line_dedup.deduplicated(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[0] == rows[0][1] and got[51] == rows[-1][1]
    for i, text in rows[1:12]:
        assert got[i].split("\n") == [x for x in text.split("\n") if x not in passage]
    assert got[50] == "\n".join(["brick"] * 11)


def test_language_model_base_is_exact(docs, empty):
    model, exact = language_model.train(docs.where("doc_id % 3 > 0"))
    tokens = {i: [*re.findall(r"[^\x20\x09-\x0D]+", low(t)), None] for i, t in enumerate(TEXTS)}
    c = Counter(w for i in [*range(18), 4] if i % 3 for w in tokens[i])
    n, v = sum(c.values()), len(c)
    assert (model.n, model.v) == (n, v)
    for r in language_model.scores(docs.select("doc_id", "text"), model, exact).where("doc_id IS NOT NULL").collect():
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known) == (len(own), sum(w in c for w in own))
        assert math.isclose(r.base_score, sum(math.log10((c[w] + 1) / (n + v + 1)) for w in own), rel_tol=1e-9)
        assert r.score < 0
    assert language_model.scores(empty.select("doc_id", "text"), *language_model.train(empty)).count() == 0


def test_language_model_keeps_every_pair(spark, monkeypatch):
    # Made-up words: pairs seen once, twice and often; with no room for broadcasts, the buckets answer for all of them.
    lines = [(i, " ".join(f"w{j}" for j in RANDOM.integers(0, 300 if i % 3 else 20_000, 1500))) for i in range(60)]
    docs = spark.createDataFrame([*lines, (60, lines[0][1]), (61, None), (62, "unseen words w1 w2")], "doc_id long, text string")
    monkeypatch.setattr(language_model, "BUCKET", 20_000)
    got = {}
    for shared in (512, 13, 3, 0):
        monkeypatch.setattr(language_model, "SHARED", shared)
        model, exact = language_model.train(docs.where("doc_id < 60"))
        assert model.buckets > 3 and model.rest.isEmpty() == (shared == 512)
        got[shared] = {r.doc_id: r.score for r in language_model.scores(docs, model, exact).collect()}
    words_of = {i: [None, *(t or "").split(), None] for i, t in docs.collect()}
    one = Counter(w for i in range(60) for w in words_of[i][1:])
    two = Counter(p for i in range(60) for p in zip(words_of[i], words_of[i][1:]))
    rough = lambda c: float(language_model.counts_of(language_model.levels_of(np.array([c])))[0]) if c else 0.0
    n, v, prior = sum(one.values()), len(one), language_model.PRIOR
    for i, own in words_of.items():
        p = lambda a, b: (rough(two[a, b]) + prior * (rough(one[b]) + 1) / (n + v + 1)) / (max(rough(one[a]), rough(two[a, b])) + prior)
        want = sum(math.log10(p(a, b)) for a, b in zip(own, own[1:]))
        assert all(math.isclose(got[s][i], want, rel_tol=0.02) for s in got), i


def test_toxicity_learns_misspelt_insults(spark):
    # Made-up sentences; the insults are the mildest that will do.
    rows = [(i, prose(30) + (f" you {('nitwit', 'dunce')[i % 8 // 4]} " if i % 4 == 0 else " ") + prose(30)) for i in range(400)]
    docs = spark.createDataFrame([*rows, (900, "n.i.t.w.i.t"), (901, None), (902, "crane wall")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "doc_id long, toxic int")
    got = {r.doc_id: r.score for r in toxicity.scores(docs, toxicity.fit(docs, labels)).collect()}
    assert all((got[i] >= 0.5) == (i % 4 == 0) for i in range(300, 400))
    assert got[900] >= 0.5 > max(got[901], got[902])
    assert len({r.score for r in toxicity.scores(docs, toxicity.fit(docs, labels.limit(0))).collect()}) <= 2 + len(docs.columns)


def test_coding_round_trip():
    for n in (0, 1, 63, 5000, 600_000):
        ids = np.minimum(RANDOM.geometric(0.01, n), 900).astype(np.uint32)
        table = rans.Table.of(rans.frequencies(np.bincount(ids, minlength=1000)))
        block = rans.encode(ids, table)
        assert (rans.decode(block, table) == ids).all()
        assert (rans.decode(block, table, n // 2, n - n // 10) == ids[n // 2 : n - n // 10]).all()
        with pytest.raises(ValueError):
            rans.decode(block[:-1] + bytes([block[-1] ^ 1]), table)


@needs_tokenizer
def test_token_files_and_packing(docs, empty):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(TOKENIZER)
    want = {i: [*plain.encode(t or "", add_special_tokens=False).ids, 0] for i, t in enumerate(TEXTS)}
    got = token_files.read(*token_files.archive(docs, TOKENIZER)).orderBy("start").collect()
    assert [r.doc_id for r in got] == [None, *range(5), *range(4, 18)]
    start = 0
    for r in got:
        assert np.frombuffer(r.ids, "<u4").tolist() == want[r.doc_id or 0] and r.start == start
        start += r.n_tokens
    rows = packing.packed(docs, TOKENIZER, (64, 512, 2048)).collect()
    assert sum(r.n_tokens for r in rows) == start
    used: dict = {}
    for r in rows:
        used.setdefault((r.sequence, r.sequence_length), []).append((r.place, r.n_tokens))
    for (_, size), parts in used.items():
        parts.sort()
        assert all(a + n == b for (a, n), (b, _) in zip(parts, parts[1:])) and sum(parts[-1]) <= size
    assert packing.packed(empty, TOKENIZER).count() == 0 == token_files.read(*token_files.archive(empty, TOKENIZER)).count()


HTML = (
    '<html><head><title>t</title><script>a("</p>")</script></head><body><header>Site</header><nav><a>Menu</a></nav><div class="wrap sidebar-left"><article>'
    "<header><h1>Head &amp; more</h1></header><p>One <b>bold<br>line<p>Two&nbsp; &lt;2&gt;<ul><li>a<li>b</ul><aside>Ad</aside><form>Mail</form></article>"
    '</div><div id="comments"><article class="comment">Nice</article></div><footer>Foot</footer></body></html>'
)


def test_pages(spark):
    pages = [(i, f"https://a.example/{i}", f"<div><div class='x'>Same on all</div><p>Own {i}</div>") for i in range(8)]
    pages += [(20, "https://b.example", HTML), (21, None, None), (22, "no url", "<p>cut <a hre"), (23, "x", ""), (None, "y", HTML), (20, "https://b.example", HTML)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in main_text.extracted(df).collect()}
    assert got[20] == "Head & more\n\nOne bold line\n\nTwo <2>\n\na\n\nb"
    assert got[3] == "Own 3" and got[21] == "" == got[23] and got[22] == "cut"

    index = warc.archive(df)
    rows = warc.read(index).collect()
    assert len(rows) == len(pages) and sum(r.record_type == "revisit" for r in rows) == 3
    for r in rows:
        html = next(h for i, _, h in pages if i == r.page_id) or ""
        assert (r.payload_bytes, r.payload_digest) == (len(html.encode()), warc.digest(html.encode()))
        assert r.record_type == "revisit" or r.payload.decode() == html
    assert {r.page_id: r.refers_to for r in rows if r.record_type == "revisit"} == {23: 21, None: 20, 20: 20}
    assert warc.read(warc.archive(df.limit(0))).count() == 0


def test_elements_nested_to_any_depth(spark):
    # Made-up pages: thousands of elements that are never closed, and drawings closed by a slash before the text.
    deep = "<div><b>" * 5000
    pages = [(i, f"https://d.example/{i}", f"<div class='x'>Same on all</div>{deep}<p>deep {i}</p><p>Own {i}</p>") for i in range(6)]
    pages += [(6, None, "<svg/><p>hi</p>"), (7, None, "<p>a<svg><path/><g/>no</svg>b<math/>c<br/>d<div/>e")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in main_text.extracted(df).collect()}
    assert all(got[i] == f"deep {i}\n\nOwn {i}" for i in range(6)) and got[6] == "hi" and got[7] == "ab\n\nc d\n\ne"
    assert main_text.extracted(df.limit(0)).count() == 0


def test_copied_pages_keep_their_text(spark):
    # Made-up pages: one under many addresses, one that differs only in a date, and others of the same host.
    same = "<div class='x'>Same on all</div>"
    story = "<div><p>The crane stood still.</p><p>Nobody knew why.</p></div>"
    pages = [(i, f"<body>{same}{story}</body>") for i in range(10)]
    pages += [(i, f"<body>{same}<span>Day {i}</span><div><p>The wall is dry and painted.</p></div></body>") for i in range(10, 20)]
    pages += [(i, f"<body>{same}<p>Own {i}</p></body>") for i in range(20, 30)]
    df = spark.createDataFrame([(i, f"https://c.example/{i}", h) for i, h in pages], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in main_text.extracted(df).collect()}
    assert {got[i] for i in range(10)} == {"The crane stood still.\n\nNobody knew why."}
    assert all(got[i] == f"Day {i}\n\nThe wall is dry and painted." for i in range(10, 20))
    assert all(got[i] == f"Own {i}" for i in range(20, 30))
