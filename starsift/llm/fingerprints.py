"""I-Match document fingerprints, implemented with native DataFrame expressions.

Each text is reduced to its distinct terms within a mid-range IDF band. These are sorted and hashed,
so word order, stop words and typos do not affect the hash (Chowdhury et al., 2002). Changing one
in-band term does, so additional hashes are computed over random subsets of the lexicon
(Kołcz, Chowdhury and Alspector, 2004). The subsets are grouped into independent families.
Within a family, each subset samples a quarter of the previous one: dense subsets suit short texts
and light edits, while sparse subsets suit long texts and heavy edits.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    array_remove,
    array_repeat,
    arrays_overlap,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    first,
    greatest,
    lit,
    log,
    lower,
    lpad,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    substring_index,
    transform,
    when,
    xxhash64,
    zip_with,
)

from starsift.operators.balance import skew_join
from starsift.sources.scratch import materialize

TERM_PATTERN = r"[\p{L}\p{N}]+"
# The default IDF band covers document frequencies from 1 in 22,000 to 1 in 10.
MIN_IDF = 2.3
MAX_IDF = 10.0
FAMILIES = 16
SUBSETS_PER_FAMILY = 5
# With fewer in-band terms than this, unrelated texts would collide on the main hash.
MIN_BAND_TERMS = 5
MAX_BROADCAST_TERMS = 2_000_000


def build_idf_lexicon(
    documents: DataFrame, min_idf: float = MIN_IDF, max_idf: float = MAX_IDF
) -> DataFrame:
    """Return the hashed terms whose IDF is between ``min_idf`` and ``max_idf``.

    IDF is ln(total documents / documents containing the term). Every row counts as a document,
    including duplicate and null texts.
    """
    idf = log(lit(documents.count()) / col("count"))
    doc_freqs = (
        documents.select(explode(_terms("text")).alias("term")).groupBy("term").count()
    )
    return materialize(
        doc_freqs.filter(idf.between(min_idf, max_idf)).select("term"), "lexicon"
    )


def compute_imatch_fingerprints(
    documents: DataFrame,
    lexicon: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    passthrough_cols: Sequence[str] = (),
    num_families: int = FAMILIES,
) -> DataFrame:
    """Return ``keys``, ``passthrough_cols`` and the ``fingerprint`` of each row's ``text``.

    The fingerprint format is ``main:family,family,...``. The main hash covers the text's terms that
    are in the lexicon, or all of its terms if fewer than five match. Each family lists the hashes
    of its non-empty subsets. Null texts are treated as empty, and null keys as ordinary values.
    Rows with the same keys and terms are deduplicated.

    Raw text is never shuffled. No shuffle is needed if the input is already partitioned by one of
    the keys.
    """
    doc_terms = documents.select(
        *keys, *passthrough_cols, _terms("text").alias("_terms")
    )
    postings = doc_terms.withColumn("_all", xxhash64(sort_array("_terms"))).select(
        *keys,
        *passthrough_cols,
        "_all",
        posexplode_outer("_terms").alias("_place", "_term"),
    )
    # Always keep the first posting so that documents with no in-band terms are not dropped.
    is_first = coalesce("_place", lit(0)) == 0
    filtered_postings = (
        _join_lexicon(postings, lexicon)
        .filter(col("_in_band") | is_first)
        .withColumns({name: when(is_first, col(name)) for name in passthrough_cols})
        .withColumn("_term", when(col("_in_band"), col("_term")))
    )
    term_sets = filtered_postings.groupBy(*keys, "_all").agg(
        sort_array(collect_set("_term")).alias("_band"),
        *(first(name, ignorenulls=True).alias(name) for name in passthrough_cols),
    )

    subsets = array_repeat("_band", num_families)
    subset_cols = [f"_subsets_{level}" for level in range(SUBSETS_PER_FAMILY)]
    for level, name in enumerate(subset_cols):
        term_sets = term_sets.withColumn(
            name, _subsample_terms(subsets, seed=level * num_families)
        )
        subsets = col(name)

    def hash_family(family_index: Column) -> Column:
        return concat_ws(
            ".", *(_subset_hash(col(name)[family_index]) for name in subset_cols)
        )

    main_hash = when(size("_band") >= MIN_BAND_TERMS, xxhash64("_band")).otherwise(
        col("_all")
    )
    family_hashes = array_join(
        transform(sequence(lit(0), lit(num_families - 1)), hash_family), ","
    )
    fingerprint = concat(lpad(F.hex(main_hash), 16, "0"), lit(":"), family_hashes)
    return term_sets.select(
        *keys, *passthrough_cols, lower(fingerprint).alias("fingerprint")
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of families (0 to 1) in which two fingerprints share a subset hash.

    Families that are empty on both sides are ignored. Identical fingerprints have similarity 1.
    """

    def families_overlap(left_family: Column, right_family: Column) -> Column:
        has_overlap = arrays_overlap(
            split(left_family, r"\."), split(right_family, r"\.")
        )
        return when((left_family != "") | (right_family != ""), has_overlap)

    families = [split(substring_index(side, ":", -1), ",") for side in (left, right)]
    matches = array_compact(zip_with(*families, families_overlap))
    similarity = size(array_remove(matches, False)) / greatest(size(matches), lit(1))
    return when(left == right, 1.0).otherwise(similarity)


def _terms(text: str) -> Column:
    words = regexp_extract_all(lower(coalesce(text, lit(""))), lit(TERM_PATTERN), 0)
    return array_distinct(transform(words, lambda word: xxhash64(word)))


def _join_lexicon(postings: DataFrame, lexicon: DataFrame) -> DataFrame:
    lexicon_terms = lexicon.select(
        col("term").alias("_term"), lit(True).alias("_in_band")
    )
    if lexicon.count() <= MAX_BROADCAST_TERMS:
        return postings.join(broadcast(lexicon_terms), "_term", "left")
    return skew_join(postings, lexicon_terms, "_term", "left")


def _subsample_terms(subsets: Column, seed: int) -> Column:
    """Filter each family's terms to a hash-based 25% sample of the lexicon, salted per family."""

    def sample_family(terms: Column, family_index: Column) -> Column:
        salt = (family_index + seed).cast("long")
        return F.filter(
            terms, lambda term: xxhash64(term.bitwiseXOR(salt)).bitwiseAND(3) == 0
        )

    return transform(subsets, sample_family)


def _subset_hash(terms: Column) -> Column:
    return when(size(terms) > 0, F.hex(shiftrightunsigned(xxhash64(terms), 24)))
