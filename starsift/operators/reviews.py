"""Filters that select the valid reviews for each analysis. Duplicate reviews are always kept."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length

from starsift.functions.numbers import is_finite
from starsift.functions.sampling import is_held_out

# Texts of at most this many characters are too short to classify or to train embeddings on.
SENTIMENT_LENGTH_THRESHOLD = 5
CONTEXT_LENGTH_THRESHOLD = 10


def filter_rated(reviews: DataFrame) -> DataFrame:
    """Return reviews with a non-null ``product_id`` and a finite rating."""
    return reviews.filter(col("product_id").isNotNull() & is_finite(col("overall")))


def filter_rated_with_user(reviews: DataFrame) -> DataFrame:
    """Return rated reviews with a non-null ``user_id``."""
    with_user = filter_rated(reviews).filter(col("user_id").isNotNull())
    return with_user.select("review_id", "user_id", "product_id", "overall")


def filter_rated_with_text(reviews: DataFrame) -> DataFrame:
    """Return rated reviews with non-null text, including empty strings."""
    with_text = filter_rated(reviews).filter(col("review_text").isNotNull())
    return with_text.select("review_id", "product_id", "overall", "review_text")


def filter_for_sentiment(reviews: DataFrame) -> DataFrame:
    """Return rated reviews with enough text for sentiment classification."""
    return filter_rated_with_text(reviews).filter(
        length("review_text") > SENTIMENT_LENGTH_THRESHOLD
    )


def filter_for_embeddings(reviews: DataFrame) -> DataFrame:
    """Return reviews, rated or not, with enough text to train word embeddings."""
    long_enough = reviews.filter(length("review_text") > CONTEXT_LENGTH_THRESHOLD)
    return long_enough.select("review_id", "review_text")


def split(reviews: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split reviews 80/20 into training and hold-out sets, based only on ``review_id``.

    Reviews with a null id go to the training set.
    """
    is_holdout = is_held_out(col("review_id"))
    return reviews.filter(~is_holdout), reviews.filter(is_holdout)
