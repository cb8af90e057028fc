import re
from collections import Counter

import numpy as np
import pytest

from starsift.operators.embeddings import VECTOR_SCHEMA, WordVectors
from starsift.plans import semantics
from starsift.sources.models import load_model, load_or_train
from tests.support import assert_same_rows, frame, is_finite, as_tuples, sql, stop_words


@pytest.fixture(scope="module")
def results(sample_results):
    return sample_results("vocabulary_thesaurus", "review_vectors")


@pytest.fixture(scope="module")
def sentences(shop):
    stop_list = stop_words(shop, "english")
    texts = sql(
        shop,
        "SELECT review_id, review_text FROM reviews WHERE length(review_text) > 10",
    )
    return {
        review_id: [
            word for word in re.findall("[a-z]+", text.lower()) if word not in stop_list
        ]
        for review_id, text in as_tuples(texts)
    }


@pytest.fixture(scope="module")
def output(tmp_path_factory):
    return tmp_path_factory.mktemp("word-vectors")


@pytest.fixture(scope="module")
def learned(spark, shop, output):
    return sorted(as_tuples(semantics.word_vectors(spark, shop, str(output))))


@pytest.fixture(scope="module")
def closest_words(learned):
    words, _, vectors = zip(*learned)
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    neighbours = []
    for term, cosines in zip(words, normalized @ normalized.T):
        ranked = [
            index
            for index in np.argsort(-cosines, kind="stable")
            if words[index] != term
        ]
        neighbours += [
            (term, n, words[i], float(cosines[i])) for n, i in enumerate(ranked[:10], 1)
        ]
    return neighbours


def test_every_frequent_word_has_a_vector(learned, sentences):
    counts = Counter(word for words in sentences.values() for word in words)
    assert [row[:2] for row in learned] == sorted(
        pair for pair in counts.items() if pair[1] >= 50
    )
    vectors = np.array([row[2] for row in learned])
    assert (
        vectors.shape[1] == 100
        and np.isfinite(vectors).all()
        and vectors.any(axis=1).all()
    )


def test_synonyms_are_nearest_neighbours(closest_words):
    synonyms = {
        "screen": "display",
        "sound": "audio",
        "broken": "cracked",
        "expensive": "overpriced",
    }
    assert synonyms.items() <= {(term, word) for term, _, word, _ in closest_words}


def test_thesaurus_matches_brute_force_search(results, closest_words):
    assert_same_rows(results["vocabulary_thesaurus"], closest_words)


def test_search_uses_saved_model_and_warns_on_unknown_term(
    spark, empty_shop, output, closest_words, caplog
):
    actual = semantics.synonym_search(
        spark, empty_shop, f"{output}/model", ["screen", "qwertz"]
    )
    expected = [row for row in closest_words if row[0] == "screen"] + [
        ("qwertz", 0, None, None)
    ]
    assert_same_rows(actual, expected)
    assert "'qwertz' is not in the vocabulary" in caplog.text


def test_review_embedding_is_mean_of_word_vectors(results, learned, sentences):
    vectors = {word: vector for word, _, vector in learned}
    actual = as_tuples(results["review_vectors"])
    assert sorted(row[0] for row in actual) == sorted(sentences)
    for review_id, word_count, known_count, embedding in actual:
        known_vectors = [
            vectors[word] for word in sentences[review_id] if word in vectors
        ]
        assert (word_count, known_count) == (
            len(sentences[review_id]),
            len(known_vectors),
        )
        assert np.allclose(
            embedding, np.sum(known_vectors, axis=0) / max(word_count, 1), atol=1e-6
        )


@pytest.mark.parametrize("max_broadcast_words", [1, 10])
def test_embedding_includes_words_beyond_broadcast_limit(spark, max_broadcast_words):
    vectors = [("common", 9, [4.0, 0.0]), ("rare", 2, [0.0, 8.0])]
    rows = [
        (1, ["rare", "common", "rare", "new"]),
        (2, ["new"]),
        (3, []),
        (4, ["common"]),
    ]
    embedded = WordVectors(frame(spark, vectors, VECTOR_SCHEMA), 2).embed(
        frame(spark, rows, "key int, words array<string>"), "key", max_broadcast_words
    )
    zero = [0.0, 0.0]
    expected = [
        (1, 4, 3, [1.0, 4.0]),
        (2, 1, 0, zero),
        (3, 0, 0, zero),
        (4, 1, 1, [4.0, 0.0]),
    ]
    assert_same_rows(embedded, expected)


def test_training_learns_rare_words_and_is_independent_of_partitioning(
    spark, unbroadcast
):
    contexts = {
        "red": "dark paint",
        "pink": "dark paint",
        "tea": "hot cup",
        "mate": "hot cup",
    }
    counts = {"red": 900, "pink": 30, "tea": 900, "mate": 30}
    rows = [
        ([word, *contexts[word].split()],)
        for word in counts
        for _ in range(counts[word])
    ]
    rows += [(["alone"],)] * 30
    model_a, model_b = (
        WordVectors.train(
            frame(session, rows, "words array<string>").repartition(num_partitions),
            4,
            30,
        )
        for session, num_partitions in ((spark, 1), (unbroadcast, 7))
    )
    assert_same_rows(model_a.table, model_b.table, tolerance=0)
    normalized = {
        word: vector / np.linalg.norm(vector)
        for word, _, vector in as_tuples(model_a.table)
    }
    assert len(normalized) == 9 and np.isfinite(normalized["alone"]).all()
    for rare, similar, unrelated in (("pink", "red", "tea"), ("mate", "tea", "red")):
        assert (
            normalized[rare] @ normalized[similar]
            > 0.9
            > normalized[rare] @ normalized[unrelated]
        )


def test_expanded_search_reuses_model_from_previous_run(
    spark, shop, tmp_path, monkeypatch
):
    synonym_rows = sorted(as_tuples(semantics.synonym_search(spark, shop)))
    monkeypatch.setattr(WordVectors, "train", lambda *_: pytest.fail("trained again"))
    actual = semantics.expanded_review_search(spark.newSession(), shop, str(tmp_path))
    assert spark.sparkContext.applicationId not in semantics._default_model_folder(
        spark, shop
    )

    texts = as_tuples(
        sql(shop, "SELECT review_id, overall, coalesce(review_text, '') FROM reviews")
    )
    reviews = [
        (id_, rating, set(re.findall("[a-z]+", text.lower())))
        for id_, rating, text in texts
    ]
    expected, expected_ids = [], []
    for term in semantics.SEARCH_TERMS:
        synonyms = [
            word
            for row_term, rank, word, _ in synonym_rows
            if row_term == term and rank
        ]
        matches = [review for review in reviews if review[2] & {term, *synonyms}]
        mean = np.mean([rating for _, rating, _ in matches if is_finite(rating)])
        exact_match_count = sum(term in words for *_, words in matches)
        expected.append((term, synonyms, exact_match_count, len(matches), float(mean)))
        expected_ids += [(term, review[0]) for review in matches]
    assert_same_rows(actual, expected)
    assert_same_rows(
        sql(tmp_path, "SELECT term, review_id FROM search_matches"), expected_ids
    )


def test_partially_saved_model_is_retrained_but_corrupt_model_raises(spark, tmp_path):
    model_dir = str(tmp_path)
    df = frame(spark, [("word", 1, [1.0])], VECTOR_SCHEMA)
    failing_model = WordVectors(
        df.selectExpr("*", "string(raise_error('stopped')) AS stop"), 1
    )
    with pytest.raises(Exception, match="stopped"):
        load_or_train(spark, model_dir, WordVectors.load, lambda: failing_model)
    with pytest.raises(FileNotFoundError):
        load_model(spark, model_dir, WordVectors.load)

    saved_model = load_or_train(
        spark, model_dir, WordVectors.load, lambda: WordVectors(df, 1)
    )
    assert_same_rows(saved_model.table, df)

    (tmp_path / "dimensions").write_text("damaged for the test")
    with pytest.raises(Exception, match="Checksum|damaged"):
        load_or_train(
            spark, model_dir, WordVectors.load, lambda: pytest.fail("trained again")
        )
