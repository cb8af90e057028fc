import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starsift.llm import queries
from starsift.llm.packing import minimum_slack_bins, pack
from tests.llm.corpus import compute_crc32, generate_text, encode_text, write_corpus
from tests.support import assert_same_rows, frame, as_dicts, read_table_records


def count_sequences(packed, capacity):
    sequence_lengths = defaultdict(int)
    for row in sorted(as_dicts(packed), key=lambda row: row["offset"]):
        assert row["offset"] == sequence_lengths[row["sequence_id"]]
        sequence_lengths[row["sequence_id"]] += row["length"]
    assert max(sequence_lengths.values(), default=0) <= capacity
    return len(sequence_lengths)


def test_packs_all_pieces_with_near_optimal_sequence_count(spark, any_corpus):
    expected = []
    for row in read_table_records(any_corpus, "documents"):
        token_ids = encode_text(row["text"], 1)
        pieces = [
            token_ids[start : start + 4096] for start in range(0, len(token_ids), 4096)
        ]
        expected += [
            (row["doc_id"], i, 4096 * i, len(piece), compute_crc32(piece))
            for i, piece in enumerate(pieces)
        ]
    packed = queries.packed_pieces(spark, any_corpus).toArrow()
    assert_same_rows(packed.select(range(5)), expected)
    assert (
        count_sequences(packed, 4096)
        <= math.ceil(sum(row[3] for row in expected) / 4096) + 1
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 30), max_size=25))
def test_each_bin_takes_longest_remaining_piece_and_minimizes_slack(lengths):
    remaining = Counter(lengths)
    for bin_lengths in minimum_slack_bins(lengths, 30):
        longest, *others = sorted(remaining.elements(), reverse=True)
        subset_sums = {longest}
        for length in others:
            subset_sums |= {
                total + length for total in subset_sums if total + length <= 30
            }
        assert (bin_lengths[0], sum(bin_lengths)) == (longest, max(subset_sums))
        assert Counter(bin_lengths) <= remaining
        remaining -= Counter(bin_lengths)
    assert not remaining


def test_rejects_pieces_exceeding_capacity():
    with pytest.raises(ValueError, match="1 to 30"):
        list(minimum_slack_bins([31], 30))


def test_pooled_packing_is_efficient_and_independent_of_query_plan(spark, unbroadcast):
    lengths = np.random.default_rng(0).integers(1, 300, 4000).tolist() + [77] * 2000
    pieces = [(min(i, 4000), 0, 0, length, 0) for i, length in enumerate(lengths)]
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    packed = pack(frame(spark, pieces, schema), 512, pool_size=1000).toArrow()
    assert count_sequences(packed, 512) <= 1.03 * sum(lengths) / 512
    assert_same_rows(
        pack(frame(unbroadcast, pieces[::-1], schema), 512, pool_size=1000), packed
    )


def test_sequences_preserve_token_ids_of_null_and_duplicate_rows(spark, tmp_path):
    documents = [
        (1, generate_text(0, 200)),
        (2, "twice"),
        (2, "twice"),
        (2, "other"),
        (None, None),
    ]
    result = as_dicts(
        queries.packed_sequences(
            spark, write_corpus(tmp_path, documents=documents), length=64
        )
    )
    pieces = Counter(
        (doc_id, *piece)
        for row in result
        for doc_id, piece in zip(
            row["doc_ids"], np.split(row["ids"], row["offsets"][1:])
        )
    )
    tokenized_documents = [(doc_id, encode_text(text, 1)) for doc_id, text in documents]
    assert pieces == Counter(
        (doc_id, *token_ids[start : start + 64])
        for doc_id, token_ids in tokenized_documents
        for start in range(0, len(token_ids), 64)
    )
