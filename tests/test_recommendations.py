import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from starsift.operators.companions import recommend_bought_together
from starsift.operators.recommender import RatingModel, recommend_top_products
from starsift.plans import recommendations
from tests.support import assert_same_rows, frame, is_held_out, as_tuples, sql

RATING_SCHEMA = "review_id bigint, user_id string, product_id string, overall double"


def rmse(errors):
    return float(np.sqrt(np.mean(np.square(errors))))


def extract_factors(rows):
    return {
        kind: {
            id_: np.array(factors)
            for row_kind, id_, _, factors in sorted(rows)
            if row_kind == kind
        }
        for kind in ("user", "product")
    }


def recommend_top_five(factors, users, seen=()):
    products = list(factors["product"])
    matrix = np.array(list(factors["product"].values()))
    for user in users:
        scores = (matrix * factors["user"][user]).sum(axis=1)
        order = (
            i
            for i in np.argsort(-scores, kind="stable")
            if (user, products[i]) not in seen
        )
        for rank, index in zip(range(1, 6), order):
            yield user, rank, products[index], float(np.clip(scores[index], 1, 5))


@pytest.fixture(scope="module")
def results(sample_results):
    return sample_results(
        "rating_model_quality",
        "recommend_products",
        "recommend_unseen_products",
        "similar_products_by_taste",
    )


@pytest.fixture(scope="module")
def ratings(shop):
    valid_filter = (
        "user_id IS NOT NULL AND product_id IS NOT NULL AND isfinite(overall)"
    )
    columns = "review_id, user_id, product_id, overall"
    return as_tuples(sql(shop, f"SELECT {columns} FROM reviews WHERE {valid_filter}"))


@pytest.fixture(scope="module")
def training(ratings):
    return [rating for rating in ratings if not is_held_out(rating[0])]


@pytest.fixture(scope="module")
def listings(shop):
    listings_by_product = defaultdict(list)
    catalogue = sql(shop, "SELECT product_id, listing_id, title, price FROM products")
    for product, *listing in sorted(as_tuples(catalogue)):
        listings_by_product[product].append(listing)
    return listings_by_product


@pytest.fixture(scope="module")
def output(tmp_path_factory):
    return str(tmp_path_factory.mktemp("factors"))


@pytest.fixture(scope="module")
def published(spark, shop, output):
    return as_tuples(recommendations.latent_factors(spark, shop, output))


@pytest.fixture(scope="module")
def predictions(published, ratings):
    users, products = extract_factors(published).values()
    return [
        (review_id, user, product, rating, float(users[user] @ products[product]))
        for review_id, user, product, rating in ratings
        if is_held_out(review_id) and user in users and product in products
    ]


def test_factors_cover_and_fit_training_set(published, training):
    counts = Counter(
        id_ for row in training for id_ in [("user", row[1]), ("product", row[2])]
    )
    assert_same_rows(
        [row[:3] for row in published], [(*id_, n) for id_, n in counts.items()]
    )
    users, products = extract_factors(published).values()
    assert rmse([rating - users[u] @ products[p] for _, u, p, rating in training]) < 0.7


def test_predictions_are_dot_products_regardless_of_partitioning(
    unbroadcast, shop, predictions
):
    assert_same_rows(
        recommendations.rating_predictions(unbroadcast, shop), predictions, 1e-4
    )


def test_model_beats_mean_baseline_on_holdout(results, ratings, training, predictions):
    mean = np.mean([row[3] for row in training])
    model_rmse = rmse([rating - predicted for *_, rating, predicted in predictions])
    baseline_rmse = rmse([rating - mean for *_, rating, _ in predictions])
    assert 0.6 < model_rmse < baseline_rmse
    expected = (
        len(training),
        len({row[1] for row in training}),
        len({row[2] for row in training}),
        len(predictions),
        len(ratings) - len(training) - len(predictions),
        model_rmse,
        baseline_rmse,
    )
    assert_same_rows(results["rating_model_quality"], [expected], 1e-6)


def test_recommends_ranked_top_five_for_holdout_users(
    results, published, ratings, listings
):
    factors = extract_factors(published)
    users = {row[1] for row in ratings if is_held_out(row[0])} & factors["user"].keys()
    expected = [
        (user, rank, product, *listing, rating)
        for user, rank, product, rating in recommend_top_five(factors, sorted(users))
        for listing in listings[product]
    ]
    actual = as_tuples(results["recommend_products"])
    assert [row[:4] for row in actual] == [row[:4] for row in expected]
    assert_same_rows(actual, expected)


def test_recommends_top_five_unrated_products_per_user(
    spark, results, ratings, listings
):
    factors = extract_factors(
        as_tuples(RatingModel.train(frame(spark, ratings, RATING_SCHEMA)).table)
    )
    seen = {row[1:3] for row in ratings}
    expected = [
        (*rec, *(listings[rec[2]][0][1:] if listings[rec[2]] else (None, None)))
        for rec in recommend_top_five(factors, factors["user"], seen)
    ]
    assert_same_rows(results["recommend_unseen_products"], expected, 1e-4)

    product_ratings = defaultdict(list)
    for *_, product, rating in ratings:
        product_ratings[product].append(rating)
    assert np.mean([np.mean(product_ratings[row[2]]) for row in expected]) > np.mean(
        [r[3] for r in ratings]
    )


def test_recommends_from_saved_factors_without_retraining(
    spark, empty_shop, published, output
):
    factors = extract_factors(published)
    actual = recommendations.recommend_unseen_products(
        spark, empty_shop, model=f"{output}/model"
    )
    assert_same_rows(
        actual.drop("title", "price"),
        list(recommend_top_five(factors, factors["user"])),
    )


def test_similar_products_are_ranked_by_cosine_similarity(results, ratings):
    actual = sorted(as_tuples(results["similar_products_by_taste"]))
    products, counts, factors, _, _ = zip(*actual)
    assert dict(zip(products, counts)) == Counter(row[2] for row in ratings)
    normalized = factors / np.linalg.norm(factors, axis=1, keepdims=True)
    for (product, *_, similar_ids, similarities), cosines in zip(
        actual, normalized @ normalized.T
    ):
        candidates = {
            other: cosine
            for other, cosine in zip(products, cosines)
            if other != product
        }
        assert np.allclose(similarities, sorted(candidates.values(), reverse=True)[:10])
        assert np.allclose(similarities, [candidates[other] for other in similar_ids])


def test_recovers_low_rank_ratings_when_hot_product_is_split(spark):
    rng = np.random.default_rng(0)
    true_ratings = rng.uniform(0.7, 1.6, (400, 2)) @ rng.uniform(0.7, 1.6, (2, 60))
    users = rng.integers(400, size=12_000)
    products = np.where(rng.random(12_000) < 1 / 3, 0, rng.integers(60, size=12_000))
    rows = [
        (n, f"u{u}", f"p{p}", true_ratings[u, p])
        for n, (u, p) in enumerate(zip(users, products))
    ]
    training, holdout = rows[:10_000], rows[10_000:]

    model = RatingModel.train(
        frame(spark, training, RATING_SCHEMA), min_ratings_per_share=500
    )
    predicted = as_tuples(
        model.predict(frame(spark, [*holdout, (-1, "new", "p0", 5.0)], RATING_SCHEMA))
    )
    assert len(predicted) == len(holdout)
    assert model.table.count() == 460
    assert (
        rmse([rating - prediction for *_, rating, prediction in predicted])
        < 0.4 * true_ratings.std()
    )
    assert (
        rmse([row[3] - row[4] for row in predicted if row[2] == "p0"])
        < 0.4 * true_ratings.std()
    )


def test_partial_sums_give_exact_least_squares_solution(spark):
    rng = np.random.default_rng(1)
    base_rows = [
        (f"u{rng.integers(300)}", f"p{rng.integers(40)}", 3.0) for _ in range(3000)
    ]
    hot_key_rows = [(f"once{n}", "bestseller", 4.0 + n % 2) for n in range(50_000)]
    rows = [(n, *rating) for n, rating in enumerate(base_rows + hot_key_rows)]
    factors = extract_factors(
        as_tuples(RatingModel.train(frame(spark, rows, RATING_SCHEMA)).table)
    )

    user_factors = np.array([factors["user"][user] for user, *_ in hot_key_rows])
    targets = np.array([row[2] for row in hot_key_rows])
    product_factors = factors["product"]["bestseller"]
    normal_matrix = user_factors.T @ user_factors + 0.1 * len(user_factors) * np.eye(10)
    assert np.allclose(
        product_factors,
        np.linalg.solve(normal_matrix, user_factors.T @ targets),
        atol=1e-5,
    )
    assert abs(np.mean(user_factors @ product_factors) - 4.5) < 0.3
    assert rmse(user_factors @ product_factors - targets) < 0.7


def test_scores_are_scaled_and_shifted_before_clamping(spark):
    schema = "id string, vector array<double>"
    users = frame(spark, [("ann", [1.0, 0.0]), ("bob", [-1.0, 0.5])], schema)
    products = frame(
        spark, [("a", [0.5, 0.0]), ("b", [1.0, 0.0]), ("c", [0.125, 0.5])], schema
    )
    expected = [
        ("ann", 1, "b", 5.0),
        ("ann", 2, "a", 5.0),
        ("bob", 1, "c", 3.75),
        ("bob", 2, "a", 1.0),
    ]
    assert_same_rows(
        recommend_top_products(users, products, 2, intercept=3.0, scale=6.0), expected
    )


@pytest.mark.parametrize("long_list", [3, 1000])
def test_bought_together_is_exact_regardless_of_long_list_threshold(spark, long_list):
    rng = random.Random(5)
    ids = [f"p{number:02}" for number in range(60)]
    also_buy = {id_: rng.sample(ids, rng.choice([0, 2, 3, 8, 40])) for id_ in ids}
    user_ratings = {
        f"u{user}": {
            id_: rng.choice([1.0, 5.0]) for id_ in rng.sample(ids, 1 + user % 9)
        }
        for user in range(150)
    }
    longest_list_id = max(ids, key=lambda id_: len(also_buy[id_]))
    user_ratings["has the first thirty"] = dict.fromkeys(
        sorted(also_buy[longest_list_id])[:30], 1.0
    ) | {longest_list_id: 5.0}

    expected = []
    for user, rated in user_ratings.items():
        support = Counter(
            c
            for id_ in rated
            if rated[id_] > 3
            for c in also_buy[id_]
            if c not in rated
        )
        top_five = sorted(support.items(), key=lambda entry: (-entry[1], entry[0]))[:5]
        expected += [(user, rank, *entry) for rank, entry in enumerate(top_five, 1)]

    reviews = [
        (0, user, *rating)
        for user, rated in user_ratings.items()
        for rating in rated.items()
    ]
    products = frame(
        spark, also_buy.items(), "product_id string, also_buy array<string>"
    )
    actual = recommend_bought_together(
        frame(spark, reviews, RATING_SCHEMA), products, long_list=long_list
    )
    assert_same_rows(actual, expected)
