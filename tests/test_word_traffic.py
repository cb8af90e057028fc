"""Tests for shuffle and materialization behavior in the word embedding jobs."""

from unittest import mock

import pytest

from starsift.operators import balance, embeddings
from starsift.operators.embeddings import VECTOR_SCHEMA, WordVectors
from starsift.plans import semantics
from tests.support import append_table_file, assert_same_rows, frame, get_executed_plan


def get_shuffle_subplans(plan):
    """Return the concatenated text of the plan's outermost Exchange subtrees."""
    if plan.nodeName() == "Exchange":
        return plan.toString()
    children = plan.children()
    return "".join(
        get_shuffle_subplans(children.apply(i)) for i in range(children.size())
    )


def test_mean_vectors_are_not_shuffled_when_the_vocabulary_is_large(unbroadcast):
    vectors = [("common", 9, [4.0, 0.0]), ("rare", 2, [0.0, 8.0])]
    input_rows = [(1, ["rare", "common"]), (2, ["common"]), (None, ["common", "new"])]
    embedded_df = WordVectors(frame(unbroadcast, vectors, VECTOR_SCHEMA), 2).embed(
        frame(unbroadcast, input_rows, "key int, words array<string>"),
        "key",
        max_broadcast_words=1,
    )
    shuffle_subplans = get_shuffle_subplans(
        embedded_df._jdf.queryExecution().executedPlan().initialPlan()
    )
    assert shuffle_subplans and "mean_vector" not in shuffle_subplans
    assert get_executed_plan(embedded_df).count("mean_vector") == 2
    expected = [(1, 2, 2, [2.0, 4.0]), (2, 1, 1, [4.0, 0.0]), (None, 2, 1, [2.0, 0.0])]
    assert_same_rows(embedded_df, expected)


@pytest.fixture
def reviews_in(spark, tmp_path, monkeypatch):
    """Return a function that writes four reviews across a given number of files.

    Stubs model training and patches the size estimate to 1 MiB and default parallelism to 4.
    """
    model = WordVectors(
        frame(spark, [("screen", 4, [1.0]), ("panel", 4, [1.0])], VECTOR_SCHEMA), 1
    )
    monkeypatch.setattr(WordVectors, "train", lambda _: model)
    monkeypatch.setattr(balance, "estimated_bytes", lambda _: 1 << 20)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 4)
    # Synthetic reviews for testing.
    texts = ["A bright screen", "A bright panel", "A bright lamp", "A very dim screen"]
    reviews = [
        {"review_id": i, "overall": 4, "review_text": text}
        for i, text in enumerate(texts)
    ]

    def write_reviews(num_files):
        for file_index in range(num_files):
            append_table_file(tmp_path, "reviews", reviews[file_index::num_files])
        return str(tmp_path)

    return write_reviews


@pytest.mark.parametrize("files, is_shuffled", [(1, True), (4, False)])
def test_search_input_is_shuffled_only_when_underpartitioned(
    spark, reviews_in, files, is_shuffled
):
    with mock.patch.object(
        semantics, "write_table", wraps=semantics.write_table
    ) as write_table_spy:
        result_df = semantics.expanded_review_search(
            spark, reviews_in(files), terms=["screen"]
        )
    assert_same_rows(result_df, [("screen", ["panel"], 2, 3, 4.0)])
    assert (
        "Exchange" in get_executed_plan(write_table_spy.call_args.args[0])
    ) == is_shuffled


@pytest.mark.parametrize("files, is_shuffled", [(1, True), (4, False)])
def test_training_input_is_shuffled_only_when_underpartitioned(
    spark, reviews_in, files, is_shuffled
):
    with mock.patch.object(
        semantics, "materialize", wraps=semantics.materialize
    ) as materialize_spy:
        semantics.synonym_search(spark, reviews_in(files), terms=["screen"])
    sentences_df = materialize_spy.call_args.args[0]
    assert sentences_df.count() == 4
    assert ("Exchange" in get_executed_plan(sentences_df)) == is_shuffled


def test_word_pairs_are_materialized_once_and_trained_in_both_directions(unbroadcast):
    sentences_df = frame(
        unbroadcast, [(["hot", "tea", "tea", "cup"],)], "words array<string>"
    )
    vocabulary_df = frame(
        unbroadcast, [("tea", 0), ("hot", 1), ("cup", 2)], "word string, index long"
    )
    with mock.patch.object(
        embeddings, "materialize", wraps=embeddings.materialize
    ) as materialize_spy:
        pairs_df, _ = embeddings._build_pairs_and_loss(
            embeddings._count_cooccurrences(sentences_df, vocabulary_df, 2), 2
        )
    expected_tea_pairs = [
        pair
        for word_index in (1, 2)
        for pair in ((0, word_index, 3, 3, 4), (word_index, 0, 3, 10, 2))
    ]
    assert_same_rows(pairs_df, expected_tea_pairs + [(0, 0, 2, 10, 4)] * 2)
    assert max(call.args[0].count() for call in materialize_spy.call_args_list) == 3
