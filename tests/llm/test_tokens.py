"""Remembered pieces give the ids that the tokenizer gives whole texts."""

import os
from functools import lru_cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from siteledger.llm import tokens, words

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(PATH), reason="TOKENIZER_DIR names no tokenizer files")
PARTS = st.sampled_from(["the", " ", "  ", "\n", "\t", "\r\n", " of", "don't", "'s", "É", " ", " ", "漢", "12", "...", "<|endoftext|>", "<|endoftext", "|>", "x", "😀", "\x00", "\u0085"])


@pytest.mark.parametrize("special", [True, False])
@settings(deadline=None, max_examples=300)
@given(texts=st.lists(st.one_of(st.none(), st.lists(PARTS, max_size=12).map("".join)), min_size=1, max_size=6))
def test_ids_equal_those_of_whole_texts(special, texts):
    plain, e = whole(special), tokens.encoder(PATH, special)
    for _ in range(2):  # the second time from memory
        for p in words.portions(pa.array(texts, pa.string())):
            ids, first = e.encode(p)
            for i in range(p.n):
                assert ids[first[i] : first[i + 1]].tolist() == plain.encode(texts[p.row + i] or "", add_special_tokens=False).ids + [tokens.END]


@lru_cache
def whole(special):
    t = Tokenizer.from_file(PATH)
    t.encode_special_tokens = not special
    return t
