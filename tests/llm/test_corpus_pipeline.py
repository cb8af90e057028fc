from collections import Counter

import corpus_pipeline
from starsift.llm import queries
from starsift.llm.simhash import find_near_duplicate_groups
from starsift.sources.scratch import materialize
from starsift.sources.tables import read_table
from tests.llm.corpus import make_edge_case_documents, encode_text, write_corpus
from tests.support import as_dicts


def run_pipeline_stages(spark, tables):
    results = [read_table(spark, tables, "documents")]
    for name, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], tables), name))
    assert all(result.dtypes == results[0].dtypes for result in results[:-1])
    return results[1:]


def ids(df):
    return Counter(row["doc_id"] for row in as_dicts(df))


def assert_all_tokens_packed(mixed, packed):
    assert ids(packed.filter("piece = 0")) == ids(mixed)
    token_count = sum(len(encode_text(row["text"], 1)) for row in as_dicts(mixed))
    assert sum(row["length"] for row in as_dicts(packed)) == token_count


def test_every_stage_takes_effect(spark, shop):
    filtered, deduplicated, mixed, packed = run_pipeline_stages(spark, shop)
    assert ids(filtered) == ids(
        queries.quality_scores(spark, shop).filter("predicted = 1")
    )
    assert ids(deduplicated) == ids(
        find_near_duplicate_groups(filtered).filter("doc_id = component_id")
    )
    assert len(ids(mixed)) < deduplicated.count() < filtered.count()
    assert max(ids(mixed).values()) > 1
    assert_all_tokens_packed(mixed, packed)


def test_edge_case_and_duplicate_rows(unbroadcast, tmp_path):
    documents = [
        *make_edge_case_documents(),
        *make_edge_case_documents()[-3:],
        (None, "no id"),
    ]
    filtered, deduplicated, mixed, packed = run_pipeline_stages(
        unbroadcast, write_corpus(tmp_path, documents=documents)
    )
    assert filtered.count() == len(documents)
    assert set(ids(deduplicated).values()) == {1}
    assert_all_tokens_packed(mixed, packed)


def test_empty_corpus(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).isEmpty()
