"""Pipeline that filters, deduplicates, mixes and packs raw documents into training sequences.

Each stage takes the Spark session, the previous stage's output and the table directory. All stages
except the last preserve their input columns, including any extra ones. Null text is treated as an
empty string throughout, and an empty input table produces an empty result.
"""

from pyspark.sql import DataFrame, SparkSession

from starsift.llm import queries
from starsift.llm.mixing import join_sampled_documents
from starsift.llm.simhash import drop_near_duplicates
from starsift.llm.tasks import repartition_to_cores
from starsift.sources.scratch import materialize
from starsift.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the ``labels`` table and drop rows that score below 0.3."""
    docs = repartition_to_cores(docs)
    return queries.train_quality_classifier(docs, sf_dir).keep_good(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ID in each near-duplicate group. Drop rows with null IDs."""
    return drop_near_duplicates(repartition_to_cores(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones. Repeated documents keep their IDs."""
    return join_sampled_documents(
        docs, queries.sample_source_mix(repartition_to_cores(docs))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack document chunks into 4,096-token sequences, including every copy of a repeated row."""
    return queries.pack_document_pieces(repartition_to_cores(docs))


STAGES = [
    ("quality", keep_good_documents),
    ("near_dedup", keep_one_of_each_group),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
