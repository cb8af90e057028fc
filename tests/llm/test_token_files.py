from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starsift.llm import queries, range_coder
from starsift.llm.token_files import Block, read_token_files, write_token_files
from starsift.llm.tokens import Encoding
from tests.llm.corpus import compute_crc32, generate_text, encode_text, tokenizer_file
from tests.support import assert_same_rows, frame, as_dicts, read_table_records

RNG = np.random.default_rng(0)


def bits_per_symbol(symbols, alphabet_size):
    words, lanes = range_coder.encode(symbols, alphabet_size)
    assert np.array_equal(
        range_coder.decode(words, lanes, len(symbols), alphabet_size), symbols
    )
    return 32 * len(words) / len(symbols)


def test_documents_round_trip_in_order(spark, any_corpus):
    expected, start = [], 0
    for row in sorted(
        read_table_records(any_corpus, "documents"), key=lambda row: row["doc_id"]
    ):
        ids = encode_text(row["text"], 2)
        expected.append((row["doc_id"], start, len(ids), compute_crc32(ids)))
        start += len(ids)
    assert_same_rows(queries.store_tokens(spark, any_corpus), expected)


def test_multi_block_files_round_trip_with_null_and_duplicate_ids(
    unbroadcast, tmp_path
):
    documents = [(None, "no id"), (0, None), (1, "a"), (1, "a"), (1, "b")]
    documents += [(doc_id, generate_text(doc_id, 20)) for doc_id in range(2, 40)]
    documents_df = frame(unbroadcast, documents[::-1], "doc_id long, text string")
    folder = str(tmp_path)
    index = as_dicts(
        write_token_files(
            documents_df, folder, Encoding(tokenizer_file(), 2), 150
        ).orderBy("start")
    )
    assert len(index) > len({entry["file"] for entry in index}) > 1
    actual = as_dicts(
        read_token_files(unbroadcast, folder).orderBy("start").select("doc_id", "ids")
    )
    assert actual == [
        {"doc_id": doc_id, "ids": encode_text(text, 2)} for doc_id, text in documents
    ]
    last_block_bytes = Path(folder, index[-1]["file"]).read_bytes()[
        index[-1]["offset"] :
    ]
    assert Block.from_bytes(last_block_bytes).doc_ids[-1] == 39


@settings(deadline=None, database=None, max_examples=50)
@given(st.lists(st.integers(0, 300_000) | st.integers(0, 2), min_size=1))
def test_block_serialization_preserves_token_ids(ids):
    block = Block(np.array([7]), np.array([len(ids)]), np.array(ids, np.int32))
    assert Block.from_bytes(block.to_bytes()).ids.tolist() == ids


def test_corruption_is_detected_at_every_byte_offset():
    serialized = Block(
        np.array([7]), np.array([50]), np.arange(50, dtype=np.int32)
    ).to_bytes()
    for i in range(len(serialized)):
        with pytest.raises(ValueError, match="damaged"):
            Block.from_bytes(
                serialized[:i] + bytes([serialized[i] ^ 1]) + serialized[i + 1 :]
            )


def test_order_0_model_approaches_entropy():
    probabilities = 1 / np.arange(1, 1001) / (1 / np.arange(1, 1001)).sum()
    entropy = -(probabilities * np.log2(probabilities)).sum()
    assert (
        bits_per_symbol(RNG.choice(1000, 300_000, p=probabilities), 1000)
        < 1.06 * entropy
    )


def test_order_1_model_learns_bigrams():
    assert bits_per_symbol(np.tile(RNG.permutation(997), 200), 997) < 0.5


def test_order_2_model_learns_trigrams():
    de_bruijn_sequence = [
        x
        for a in range(16)
        for x in [a, *(x for b in range(a + 1, 16) for x in (a, b))]
    ]
    assert bits_per_symbol(np.tile(de_bruijn_sequence, 801), 16) < 0.5


def test_coding_overhead_is_low_for_random_and_constant_input():
    assert bits_per_symbol(RNG.integers(0, 1 << 16, 200_000), 1 << 16) < 17
    assert bits_per_symbol(np.zeros(5000, np.int64), 1) < 0.2
