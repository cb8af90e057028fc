import math
from collections import Counter

import pytest
import regex
from pyspark.sql.functions import lit
from xxhash import xxh64_intdigest

from starsift.llm import fingerprints, queries
from starsift.llm.fingerprints import (
    build_idf_lexicon,
    compute_imatch_fingerprints,
    fingerprint_similarity,
)
from tests.llm.corpus import generate_text
from tests.support import (
    assert_same_rows,
    frame,
    get_executed_plan,
    as_tuples,
    read_table_records,
)

DOCUMENT_SCHEMA = "doc_id long, text string"


def to_signed_int64(number):
    return number - (number >> 63 << 64)


def hash_numbers(numbers):
    state = 42
    for number in numbers:
        state = xxh64_intdigest(number.to_bytes(8, "little", signed=True), state)
    return state


def brute_force_fingerprints(documents):
    terms_by_doc = {
        row["doc_id"]: {
            to_signed_int64(xxh64_intdigest(word.encode(), 42))
            for word in regex.findall(
                fingerprints.TERM_PATTERN, (row["text"] or "").lower()
            )
        }
        for row in documents
    }
    doc_frequencies = Counter(term for terms in terms_by_doc.values() for term in terms)
    for doc_id, terms in terms_by_doc.items():
        lexicon_terms = sorted(
            term
            for term in terms
            if 2.3 <= math.log(len(terms_by_doc) / doc_frequencies[term]) <= 10
        )
        families = []
        for family in range(16):
            subset, hashes = lexicon_terms, []
            for salt in range(family, 80, 16):
                subset = [
                    term for term in subset if hash_numbers([term ^ salt]) % 4 == 0
                ]
                hashes += [f"{hash_numbers(subset) >> 24:x}"] * bool(subset)
            families.append(".".join(hashes))
        primary_hash = hash_numbers(
            lexicon_terms if len(lexicon_terms) >= 5 else sorted(terms)
        )
        yield doc_id, f"{primary_hash:016x}:{','.join(families)}"


@pytest.fixture(scope="module")
def lexicon(spark):
    background_documents = [
        (seed, "the " + generate_text(seed, 300)) for seed in range(40)
    ]
    return build_idf_lexicon(frame(spark, background_documents, DOCUMENT_SCHEMA))


def test_fingerprints_match_brute_force(spark, any_corpus):
    expected = list(
        brute_force_fingerprints(read_table_records(any_corpus, "documents"))
    )
    assert_same_rows(queries.document_fingerprints(spark, any_corpus), expected)


def test_large_lexicon_is_joined_without_broadcast(
    unbroadcast, odd_corpus, monkeypatch
):
    monkeypatch.setattr(fingerprints, "MAX_BROADCAST_TERMS", 0)
    result = queries.document_fingerprints(unbroadcast, odd_corpus)
    assert not regex.search("Broadcast|Python|Arrow|Pandas", get_executed_plan(result))
    assert_same_rows(
        result,
        list(brute_force_fingerprints(read_table_records(odd_corpus, "documents"))),
    )


def test_similarity_decreases_as_texts_diverge(spark, lexicon):
    words = generate_text(0, 300).split()
    unrelated_words = generate_text(1, 300).split()
    variants = [
        words,
        ["THE", "unheardof", *words[::-1]],
        words[:290],
        words[:180] + unrelated_words[:120],
    ]
    texts = [" ".join(variant) for variant in [*variants, unrelated_words, []]]
    fingerprints_by_id = dict(
        as_tuples(
            compute_imatch_fingerprints(
                frame(spark, enumerate(texts), DOCUMENT_SCHEMA), lexicon
            )
        )
    )
    similarities = [
        fingerprint_similarity(
            lit(fingerprints_by_id[0]), lit(fingerprints_by_id[doc_id])
        )
        for doc_id in range(1, 6)
    ]
    reordered, trimmed, edited, unrelated, empty = (
        spark.range(1).select(*similarities).first()
    )
    assert 1 == reordered >= trimmed > edited > unrelated >= empty == 0


def test_duplicate_rows_and_null_ids(spark, lexicon):
    documents = [
        (1, generate_text(0, 50)),
        (1, generate_text(0, 50)),
        (1, generate_text(1, 50)),
        (None, generate_text(0, 50)),
    ]
    result = as_tuples(
        compute_imatch_fingerprints(frame(spark, documents, DOCUMENT_SCHEMA), lexicon)
    )
    assert Counter(doc_id for doc_id, _ in result) == {1: 2, None: 1}
    assert len({fingerprint for _, fingerprint in result}) == 2
