"""Document quality scoring with an additive model over surface-level text features."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from starsift.llm import text_features
from starsift.llm.additive_model import AdditiveModel
from starsift.llm.tasks import make_arrow_udf
from starsift.sources.scratch import materialize

MAX_TRAINING_ROWS = 50_000
# Set below 0.5 because dropping a good document costs more than keeping a borderline one.
MIN_SCORE = 0.3


@dataclass(frozen=True)
class QualityClassifier:
    """Text-only classifier with a few thousand lookup table entries, regardless of corpus size."""

    model: AdditiveModel

    @classmethod
    def train(
        cls, documents: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
    ) -> "QualityClassifier":
        """Fit a model to ``labels.quality`` on up to ``max_rows`` documents, sampled by ID hash.

        Labels other than 0 and 1, and labels with no matching document, are ignored. IDs are
        deduplicated, keeping the highest label. With no labels, every score is 0.5.
        """
        valid_labels = (
            labels.filter(col("quality").isin(0, 1))
            .groupBy("doc_id")
            .agg(F.max("quality").alias("label"))
            .join(documents.select("doc_id"), "doc_id", "left_semi")
        )
        sample = valid_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_rows)
        broadcast_sample = broadcast(materialize(sample, "quality-sample"))
        features_udf = make_arrow_udf(
            documents.sparkSession, _extract_feature_lists, "array<double>"
        )
        examples = (
            documents.select("doc_id", "text")
            .join(broadcast_sample, "doc_id")
            .select("doc_id", "label", features_udf("text").alias("measures"))
            .groupBy("doc_id", "label")
            .agg(F.min("measures").alias("measures"))
            .toArrow()
            .sort_by("doc_id")
        )
        feature_values = examples["measures"].combine_chunks().flatten().to_numpy()
        feature_matrix = feature_values.reshape(-1, len(text_features.FEATURE_NAMES))
        return cls(AdditiveModel.fit(feature_matrix, examples["label"].to_numpy()))

    def score(self, documents: DataFrame, output_col: str = "score") -> DataFrame:
        """Add or replace ``output_col`` with the probability that ``text`` is high quality.

        Null texts are treated as empty.
        """
        model = self.model

        def predict_proba(texts: pa.Array) -> pa.Array:
            return pa.array(model.probability(_extract_feature_matrix(texts)))

        score_udf = make_arrow_udf(documents.sparkSession, predict_proba, "double")
        return documents.withColumn(output_col, score_udf("text"))

    def keep_good(
        self, documents: DataFrame, min_score: float = MIN_SCORE
    ) -> DataFrame:
        """Return the rows that score at least ``min_score``, with their columns unchanged."""
        temp_col = "_" + max(documents.columns, key=len)
        return (
            self.score(documents, temp_col)
            .filter(col(temp_col) >= min_score)
            .drop(temp_col)
        )


def _extract_feature_matrix(texts: pa.Array) -> np.ndarray:
    rows = [text_features.extract_features(text.as_py() or "") for text in texts]
    return np.array(rows, np.float64).reshape(-1, len(text_features.FEATURE_NAMES))


def _extract_feature_lists(texts: pa.Array) -> pa.Array:
    return pa.array(_extract_feature_matrix(texts).tolist(), pa.list_(pa.float64()))
