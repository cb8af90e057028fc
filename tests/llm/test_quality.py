import zlib

import numpy as np
from pyspark.sql.functions import lit

from starsift.llm import queries, text_features
from starsift.llm.additive_model import AdditiveModel
from starsift.llm.quality import QualityClassifier
from starsift.sources.tables import read_table
from tests.llm.corpus import make_edge_case_documents, generate_text, write_corpus
from tests.support import assert_same_rows, as_dicts, read_table_records


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_held_out_recall_meets_thresholds(spark, shop):
    labels = {
        row["doc_id"]: row["quality"] for row in read_table_records(shop, "labels")
    }
    result = as_dicts(queries.quality_scores(spark, shop))
    assert len(result) == len(read_table_records(shop, "documents"))
    assert all(row["held_out"] == is_held_out(row["doc_id"]) for row in result)
    assert all(row["predicted"] == (row["score"] >= 0.3) for row in result)
    for label, min_recall in ((1, 0.97), (0, 0.75)):
        class_rows = [
            row
            for row in result
            if row["held_out"] and labels.get(row["doc_id"]) == label
        ]
        assert np.mean([row["predicted"] == label for row in class_rows]) >= min_recall


def test_scores_ignore_held_out_labels_and_other_columns(spark, shop, tmp_path):
    documents = [
        (row["doc_id"], row["text"]) for row in read_table_records(shop, "documents")
    ]
    labels = [
        (row["doc_id"], row["quality"] ^ is_held_out(row["doc_id"]))
        for row in read_table_records(shop, "labels")
    ]
    modified_corpus = write_corpus(tmp_path, documents=documents[::-1], labels=labels)
    assert_same_rows(
        queries.quality_scores(spark, modified_corpus),
        queries.quality_scores(spark, shop),
    )


def test_pairwise_terms_learn_feature_interactions():
    features = np.random.default_rng(0).normal(size=(6000, 5))
    labels = ((features[:, 1] > 0) ^ (features[:, 3] > 0)).astype(int)

    def compute_accuracy(model):
        return np.mean((model.probability(features[4000:]) > 0.5) == labels[4000:])

    model = AdditiveModel.fit(features[:4000], labels[:4000], pairs=1)
    assert (1, 3) in model.tables
    assert compute_accuracy(model) > 0.95
    assert (
        compute_accuracy(AdditiveModel.fit(features[:4000], labels[:4000], pairs=0))
        < 0.6
    )


def test_detects_noise_at_end_of_long_text():
    feature_index = text_features.FEATURE_NAMES.index("worst_window_noise_share")
    clean_text = generate_text(0, 50_000)
    assert (
        text_features.extract_features(clean_text)[feature_index]
        < 0.1
        < text_features.extract_features(clean_text + " $$$" * 90)[feature_index]
    )


def test_edge_case_rows_and_labels(unbroadcast, tmp_path):
    documents = [
        *make_edge_case_documents(),
        (None, "no id"),
        (0, "same id"),
        (0, "same id"),
    ]
    labels = [
        (0, 0),
        (0, 1),
        (3, None),
        (None, 1),
        (5, 1),
        (6, 7),
        (9, 0),
        (30, 1),
        (33, 1),
    ]
    result = queries.quality_scores(
        unbroadcast, write_corpus(tmp_path, documents=documents, labels=labels)
    )
    assert [0 < row["score"] < 1 for row in as_dicts(result)] == [True] * len(documents)


def test_keeps_all_documents_unchanged_without_labels(spark, odd_corpus):
    documents = read_table(spark, odd_corpus, "documents")
    assert_same_rows(
        queries.train_quality_classifier(documents, odd_corpus).keep_good(documents),
        documents,
    )


def test_training_sample_is_capped_at_max_rows(spark, shop):
    documents = read_table(spark, shop, "documents")
    labels = documents.select("doc_id", lit(1).alias("quality"))
    assert QualityClassifier.train(
        documents, labels, max_rows=9
    ).model.intercept == np.log(10)


def test_empty_corpus(spark, empty_corpus):
    assert queries.quality_scores(spark, empty_corpus).isEmpty()
