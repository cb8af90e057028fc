"""Stop word lists for the text jobs, from the ``stop_words`` table or built-in defaults."""

import pyarrow as pa
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starsift.sources.tables import Tables, has_table, read_table

# The lists are maintained by hand and inlined in the query plan as a set.
MAX_STOP_WORDS = 100_000

# Words too common in product reviews to be informative to the classifier or a reader.
SENTIMENT_STOP_WORDS = "product bought item review purchased one".split()
KEYWORD_STOP_WORDS = """
    product one great good bad use get like just bought will time work works don't does didn't thing
    purchase review really much well even back make
""".split()
DEEP_DIVE_STOP_WORDS = [*KEYWORD_STOP_WORDS, "price", "would"]


def read_stop_word_lists(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return rows of ``word`` and ``list_name`` (english, sentiment, keywords or deep_dive)."""
    if has_table(spark, tables, "stop_words"):
        return read_table(spark, tables, "stop_words")
    defaults = {
        "english": StopWordsRemover.loadDefaultStopWords("english"),
        "sentiment": SENTIMENT_STOP_WORDS,
        "keywords": KEYWORD_STOP_WORDS,
        "deep_dive": DEEP_DIVE_STOP_WORDS,
    }
    rows = [
        {"word": word, "list_name": name}
        for name in defaults
        for word in defaults[name]
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def read_stop_words(spark: SparkSession, tables: Tables, *list_names: str) -> list[str]:
    """Return the sorted, deduplicated words from the named lists."""
    stop_words = read_stop_word_lists(spark, tables).filter(
        col("list_name").isin(*list_names)
    )
    rows = stop_words.select("word").dropna().take(MAX_STOP_WORDS + 1)
    if len(rows) > MAX_STOP_WORDS:
        raise ValueError(
            f"The lists {list_names} hold more than {MAX_STOP_WORDS} stop words"
        )
    return sorted({row.word for row in rows})
