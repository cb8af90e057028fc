import math
from collections import Counter

import numpy as np
import pytest

from starsift.llm import queries
from starsift.llm.mixing import (
    MixTarget,
    choose_exponent,
    join_sampled_documents,
    sample_mixture,
)
from tests.llm.corpus import encode_text
from tests.support import (
    assert_same_rows,
    frame,
    as_dicts,
    as_tuples,
    read_table_records,
)

DOCUMENT_SIZE_SCHEMA = "doc_id long, source string, n_tokens long"
DOCUMENT_SIZES = [
    (i, "hot" if i < 3000 else "warm" if i < 3600 else None, 1 + i % 19)
    for i in range(3700)
]
TOKENS = np.array([9000.0, 900.0, 100.0])
ONCE = np.ones(3)


def weights(exponent):
    return TOKENS**exponent / (TOKENS**exponent).sum()


def count_tokens_by_source(rows):
    totals = Counter()
    for row in rows:
        totals[row["source"]] += row["n_tokens"]
    return totals


@pytest.fixture(scope="module")
def draws(spark):
    return as_dicts(
        sample_mixture(
            frame(spark, DOCUMENT_SIZES, DOCUMENT_SIZE_SCHEMA), block_size=32
        )
    )


def test_exponent_achieves_target_entropy():
    source_weights = weights(
        choose_exponent(TOKENS, ONCE, 10_000, MixTarget(1.0, max_epochs=100))
    )
    assert -(source_weights * np.log2(source_weights)).sum() == pytest.approx(1.0)


def test_max_epochs_overrides_target_entropy():
    source_weights = weights(
        choose_exponent(TOKENS, ONCE, 10_000, MixTarget(math.inf, max_epochs=3))
    )
    assert 10_000 * source_weights[2] / TOKENS[2] == pytest.approx(3)


def test_extreme_mix_targets():
    assert choose_exponent(TOKENS, ONCE, 10_000, MixTarget(0.0)) == 1
    assert choose_exponent(TOKENS, ONCE, 300, MixTarget(math.inf)) == 0
    with pytest.raises(ValueError, match="passes over the corpus"):
        choose_exponent(TOKENS, ONCE, 50_000, MixTarget())


def test_each_source_meets_token_quota_within_half_a_document(draws):
    input_tokens = count_tokens_by_source(
        dict(zip(["doc_id", "source", "n_tokens"], row)) for row in DOCUMENT_SIZES
    )
    raw_weights = {
        source: tokens ** draws[0]["exponent"]
        for source, tokens in input_tokens.items()
    }
    for source, tokens in count_tokens_by_source(draws).items():
        assert (
            abs(
                tokens
                - input_tokens.total() * raw_weights[source] / sum(raw_weights.values())
            )
            <= 10
        )


def test_source_is_exhausted_before_documents_repeat(draws):
    sample_counts = Counter(row["doc_id"] for row in draws)
    counts_by_source = {
        source: {
            sample_counts[doc_id]
            for doc_id, doc_source, _ in DOCUMENT_SIZES
            if doc_source == source
        }
        for _, source, _ in DOCUMENT_SIZES[::100]
    }
    assert counts_by_source == {"hot": {0, 1}, "warm": {1, 2}, None: {4}}


def test_each_window_of_mixture_matches_source_weights(draws):
    ordered = sorted(draws, key=lambda row: row["position"])
    expected_weights = {row["source"]: row["weight"] for row in draws}
    for start in range(0, len(ordered) - 500, 500):
        window_tokens = count_tokens_by_source(ordered[start : start + 500])
        shares = {
            source: tokens / window_tokens.total()
            for source, tokens in window_tokens.items()
        }
        assert shares == pytest.approx(expected_weights, abs=0.01)
    epoch_doc_ids = [
        [row["doc_id"] for row in ordered if row["epoch"] == epoch] for epoch in (2, 3)
    ]
    assert epoch_doc_ids[0] != epoch_doc_ids[1] and sorted(epoch_doc_ids[0]) == sorted(
        epoch_doc_ids[1]
    )


def test_mixture_is_independent_of_query_plan(unbroadcast, draws):
    result = sample_mixture(
        frame(unbroadcast, DOCUMENT_SIZES[::-1], DOCUMENT_SIZE_SCHEMA).repartition(5),
        block_size=32,
    )
    assert_same_rows(result, [tuple(row.values()) for row in draws])


def test_source_mix_token_counts_match_tokenizer(spark, any_corpus):
    token_counts = {
        row["doc_id"]: len(encode_text(row["text"], 1))
        for row in read_table_records(any_corpus, "documents")
    }
    result = as_dicts(queries.source_mix(spark, any_corpus))
    assert all(row["n_tokens"] == token_counts[row["doc_id"]] for row in result)
    assert len({row["doc_id"] for row in result}) >= 0.6 * len(token_counts)


def test_single_source_preserves_null_and_duplicate_rows(spark):
    rows = [(1, "a", 5), (1, "a", 5), (None, "a", 3), (2, "a", None), (3, "a", -1)]
    df = frame(spark, [*rows, (4, "no tokens", 0)], DOCUMENT_SIZE_SCHEMA)
    assert_same_rows(as_tuples(join_sampled_documents(df, sample_mixture(df))), rows)
