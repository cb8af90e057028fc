from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starsift.llm import tokens
from starsift.llm.tokens import Encoding
from tests.llm.corpus import generate_text, encode_text, tokenizer_file

EDGE_CASE_TEXT_STRATEGY = st.text(
    st.sampled_from(" \t\n\x0b\x1c\x85\xa0́'sΣİa1.~") | st.characters(codec="utf-8")
)


def encode_texts(encoding, texts):
    batches = encoding.encode(pa.array(texts, pa.string()))
    return [
        ids[start:stop].tolist()
        for _, ids, offsets in batches
        for start, stop in pairwise(offsets)
    ]


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.none() | EDGE_CASE_TEXT_STRATEGY, max_size=4))
def test_cached_word_encoding_matches_full_text_encoding(texts):
    encoding = Encoding(tokenizer_file(), 1, by_word=True)
    assert encode_texts(encoding, texts) == [encode_text(text, 1) for text in texts]


def test_full_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "MAX_CACHE_BYTES", 9000)
    monkeypatch.setattr(tokens, "BYTES_PER_RUN", 1500)
    texts = [generate_text(seed % 7, 100) for seed in range(30)]
    encoding = Encoding(tokenizer_file(), 1, by_word=True)
    assert encode_texts(encoding, texts) == [encode_text(text, 1) for text in texts]


def test_whitespace_preserving_tokenizer_requires_full_text_encoding():
    name = "byte_bpe_50k.json"
    texts = ["two  spaces\n", None]
    assert encode_texts(Encoding(tokenizer_file(name), 0), texts) == [
        encode_text(text, 0, name) for text in texts
    ]
    with pytest.raises(ValueError, match="word by word"):
        encode_texts(Encoding(tokenizer_file(name), 0, by_word=True), texts)
