"""Array kernels for words against plain regular expressions."""

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from siteledger.llm import words

PATTERNS = {"FOLDED": r"[^\x20\x09-\x0D]+", "LETTERS": r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "LINES": r"[^\n]+"}
TEXTS = st.lists(st.one_of(st.none(), st.text(st.sampled_from("aAbZ9. \n\t\x0b,é漢 "), max_size=30)), max_size=12)


def lower(t):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), t)


@settings(deadline=None)
@given(TEXTS, st.sampled_from([1, 40, 10_000]))
def test_words_match_the_pattern(texts, size):
    for name, pattern in PATTERNS.items():
        fold = name != "LINES"
        want = [re.findall(pattern, lower(t or "") if fold else t or "") for t in texts]
        got, hashes = [], {}
        for p in words.portions(pa.array(texts, pa.string()), size):
            w = words.words(p, getattr(words, name))
            for i in range(p.n):
                span = range(w.first[i], w.first[i + 1])
                own = [p.data[w.starts[k] : w.ends[k]].tobytes().decode() for k in span]
                own = [lower(x) for x in own] if fold else own
                got.append(own)
                for x, k in zip(own, span):
                    assert hashes.setdefault(x, w.hashes[k]) == w.hashes[k]
        assert got == want
        assert len(set(hashes.values())) == len(hashes)


def test_windows_stay_inside_a_text():
    p = next(words.portions(pa.array(["a b c", "", "a b", "b c"])))
    h, at = words.windows(words.words(p, words.FOLDED), 2)
    assert at.tolist() == [0, 1, 3, 5]
    assert h[0] == h[2] and h[1] == h[3] and h[0] != h[1]
