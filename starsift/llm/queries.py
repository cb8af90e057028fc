"""Job entry points that run the training-data operators on named tables with production defaults."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lower, lpad

from starsift.llm import (
    chat,
    extraction,
    fingerprints,
    mixing,
    packing,
    simhash,
    token_files,
    warc,
)
from starsift.llm.quality import MIN_SCORE, QualityClassifier
from starsift.llm.tasks import repartition_to_cores
from starsift.llm.threshold_search import quantize, top_inner_products
from starsift.llm.tokens import Encoding
from starsift.sources.scratch import materialize, output_folder
from starsift.sources.tables import Tables, read_table

WORD_TOKENIZER = "word_bpe_49k.json"
# End-of-document token ids for packed sequences and token files, respectively.
PACKED_END_ID = 1
STORED_END_ID = 2

TOP_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT query_id,
       row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 20
"""


def document_fingerprints(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute each document's I-Match fingerprint using a lexicon built from the corpus."""
    documents = _read(spark, tables, "documents")
    return fingerprints.compute_imatch_fingerprints(
        documents, fingerprints.build_idf_lexicon(documents)
    )


def closest_embeddings(
    spark: SparkSession,
    tables: Tables,
    count: int = 20,
    query_every: int = 20,
    scale: int = 64,
) -> DataFrame:
    """Run an exact top-k inner product search over integer-quantized embeddings.

    Vectors whose id is divisible by ``query_every`` are the queries. Every vector is a candidate.
    """
    vectors = read_table(spark, tables, "embeddings").select(
        col("vec_id").alias("id"), quantize(col("embedding"), scale).alias("vector")
    )
    top_k = top_inner_products(
        vectors.filter(col("id") % query_every == 0), vectors, count
    )
    return top_k.withColumnRenamed("id", "vec_id")


def page_texts(spark: SparkSession, tables: Tables, separator: str = " ") -> DataFrame:
    """Extract each page's main text using the consensus paths for its host."""
    texts = extraction.extract_main_text(
        _read(spark, tables, "pages"), separator=separator
    )
    n_chars = F.length("text").cast("long").alias("n_chars")
    return texts.select("page_id", "url", "text", n_chars, "path", "by_consensus")


def formatted_conversations(spark: SparkSession, tables: Tables) -> DataFrame:
    """Format each conversation for fine-tuning, including its turn spans and loss mask."""
    return chat.format_conversations(read_table(spark, tables, "conversations"))


def quality_scores(
    spark: SparkSession, tables: Tables, min_score: float = MIN_SCORE
) -> DataFrame:
    """Score every document for quality. A fifth of the labels is held out of training."""
    documents = _read(spark, tables, "documents").select("doc_id", "text")
    scored = train_quality_classifier(documents, tables).score(documents)
    predicted = (col("score") >= min_score).cast("int").alias("predicted")
    return scored.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def source_mix(
    spark: SparkSession,
    tables: Tables,
    tokenizer: str | None = None,
    max_epochs: float = 4.0,
) -> DataFrame:
    """Rebalance sources by temperature sampling, with a token budget equal to the corpus size."""
    return sample_source_mix(_read(spark, tables, "documents"), tokenizer, max_epochs)


def near_duplicates(
    spark: SparkSession,
    tables: Tables,
    shingle_words: int = simhash.SHINGLE_WORDS,
    max_distance: int = simhash.MAX_DISTANCE,
) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    documents = _read(spark, tables, "documents")
    groups = simhash.find_near_duplicate_groups(documents, shingle_words, max_distance)
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def packed_pieces(
    spark: SparkSession,
    tables: Tables,
    tokenizer: str | None = None,
    length: int = packing.SEQUENCE_LENGTH,
) -> DataFrame:
    """Bin-pack documents into training sequences, splitting only those longer than ``length``."""
    return pack_document_pieces(_read(spark, tables, "documents"), tokenizer, length)


def packed_sequences(
    spark: SparkSession,
    tables: Tables,
    tokenizer: str | None = None,
    length: int = packing.SEQUENCE_LENGTH,
) -> DataFrame:
    """Pack all documents and return each training sequence's token ids and document boundaries."""
    documents = _read(spark, tables, "documents")
    encoding = _resolve_encoding(tokenizer, PACKED_END_ID)
    pieces = materialize(
        packing.tokenize_into_pieces(documents, encoding, length), "token-pieces"
    )
    return packing.assemble_sequences(pieces, packing.pack(pieces, length))


def archive_pages(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Write pages to WARC files with deduplicated payloads, then read back the record metadata."""
    folder = output_folder(spark, output, "archive_pages")
    warc.write_warc(_read(spark, tables, "pages"), folder)
    payload_bytes = F.length("payload").cast("long").alias("payload_bytes")
    records = (
        warc.read_warc(spark, folder)
        .select("*", payload_bytes)
        .drop("payload", "url", "date")
    )
    payload_columns = ("payload_bytes", "payload_digest")
    resolved = warc.resolve_revisits(materialize(records, "records"), *payload_columns)
    return resolved.select(
        "page_id", *payload_columns, "record_type", "refers_to", "segments", "problem"
    )


def store_tokens(
    spark: SparkSession,
    tables: Tables,
    output: str | None = None,
    tokenizer: str | None = None,
) -> DataFrame:
    """Write all documents to compressed token files, then read back the per-document metadata."""
    folder = output_folder(spark, output, "store_tokens")
    documents = read_table(spark, tables, "documents")
    token_files.write_token_files(
        documents, folder, _resolve_encoding(tokenizer, STORED_END_ID)
    )
    return token_files.read_token_files(spark, folder, with_ids=False)


def train_quality_classifier(documents: DataFrame, tables: Tables) -> QualityClassifier:
    """Train a quality classifier on the labeled documents, excluding the holdout set."""
    labels = read_table(documents.sparkSession, tables, "labels")
    return QualityClassifier.train(documents, labels.filter(~_is_held_out()))


def sample_source_mix(
    documents: DataFrame, tokenizer: str | None = None, max_epochs: float = 4.0
) -> DataFrame:
    """Sample a source mixture, sizing each document by its token count when packed."""
    n_tokens = _resolve_encoding(tokenizer, PACKED_END_ID).count(
        documents.sparkSession, "text"
    )
    token_counts = documents.select("doc_id", "source", n_tokens.alias("n_tokens"))
    return mixing.sample_mixture(token_counts, mixing.MixTarget(max_epochs=max_epochs))


def pack_document_pieces(
    documents: DataFrame,
    tokenizer: str | None = None,
    length: int = packing.SEQUENCE_LENGTH,
) -> DataFrame:
    """Split documents into pieces and assign each piece a position in a sequence."""
    encoding = _resolve_encoding(tokenizer, PACKED_END_ID)
    return packing.pack(
        packing.tokenize_into_pieces(documents, encoding, length, with_ids=False),
        length,
    )


def _resolve_encoding(tokenizer: str | None, end_id: int) -> Encoding:
    """Return the encoding for ``tokenizer``, defaulting to the word tokenizer in ``TOKENIZER_DIR``."""
    if tokenizer:
        return Encoding(tokenizer, end_id)
    return Encoding(
        os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER), end_id, by_word=True
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0


def _read(spark: SparkSession, tables: Tables, name: str) -> DataFrame:
    return repartition_to_cores(read_table(spark, tables, name))
