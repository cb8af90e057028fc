import json
import pickle
import uuid
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    WriterCommitMessage,
)

from starsift.jobs import JOBS
from starsift.plans import dashboard, ingest, load, refresh
from starsift.sources.deliveries import read_delivery
from starsift.sources.tables import Store, read_table
from tests.support import (
    assert_same_rows,
    make_line_records,
    as_tuples,
    sql,
    read_table_records,
    write_tables,
)

# Synthetic test records for each input schema.
DECLARED_SCHEMA_REVIEW = {"reviewer_id": "u", "asin": "A", "review_text": "fine"}
RAW_DUMP_REVIEW = {"reviewerID": "u", "asin": "A", "reviewText": "fine"}
CONVERTED_DUMP_REVIEW = {"line_no": 1, "record": RAW_DUMP_REVIEW}
UNKNOWN_SCHEMA_REVIEW = {"author": "u", "asin": "A", "overall": 5.0, "body": "fine"}
PRODUCT_RECORD = {"asin": "A", "title": "Lamp", "rank": "7 in Home"}


def write_two_files(folder, first_record, last_record):
    folder.mkdir()
    (folder / "a").write_text("\n".join([json.dumps(first_record)] * 1500))
    (folder / "b").write_text(json.dumps(last_record))
    return str(folder)


@pytest.fixture(scope="module")
def deliveries(odd_shop, tmp_path_factory):
    folder = tmp_path_factory.mktemp("deliveries")
    for table in ("raw_reviews", "raw_products"):
        (folder / table).write_text(
            "\n".join(map(json.dumps, read_table_records(odd_shop, table)))
        )
    return str(folder / "raw_reviews"), str(folder / "raw_products")


@pytest.mark.parametrize("file_format", ["parquet", "json"])
def test_loaded_tables_match_individual_step_outputs(
    spark, odd_shop, deliveries, tmp_path, file_format
):
    store = Store(str(tmp_path), file_format)
    summary = as_tuples(load.load_star_schema(spark, store, *deliveries))

    reviewed_df = load.reviewed_products(spark, odd_shop).select("line_no")
    products_df = load.clean_products(spark, odd_shop).join(reviewed_df, "line_no")
    expected = {
        "reviews": load.clean_reviews(spark, odd_shop),
        "products": products_df.withColumnRenamed("line_no", "listing_id"),
        "users": load.reviewer_dimension(spark, odd_shop),
    }
    for name, row_count, *_ in summary:
        actual = as_tuples(
            read_table(spark, store, name).select(*expected[name].columns)
        )
        assert_same_rows(actual, expected[name])
        assert row_count == len(actual)


def test_connector_store_matches_file_store(spark, deliveries, tmp_path):
    class CollectionReaderWriter(DataSourceReader, DataSourceWriter):
        def __init__(self, options, columns):
            self.folder = Path(options["database"], options["collection"])
            self.columns = columns

        def read(self, partition):
            for file in self.folder.glob("*"):
                for document in pickle.loads(file.read_bytes()):
                    yield tuple(map(document.get, self.columns))

        def write(self, iterator):
            self.folder.mkdir(exist_ok=True)
            documents = [row.asDict(recursive=True) for row in iterator]
            (self.folder / uuid.uuid4().hex).write_bytes(pickle.dumps(documents))
            return WriterCommitMessage()

    class Documents(DataSource):
        """Fake document store that identifies tables by collection name."""

        def reader(self, schema):
            return CollectionReaderWriter(self.options, schema.names)

        def writer(self, schema, overwrite):
            return CollectionReaderWriter(self.options, schema.names)

    spark.dataSource.register(Documents)
    connector_store = Store(
        "", "Documents", {"database": str(tmp_path)}, table_option="collection"
    )
    reports = []
    for store in (connector_store, Store(str(tmp_path))):
        load.load_star_schema(spark, store, *deliveries)
        reports.append(dashboard.reviewer_profiles(spark, store))
    assert_same_rows(*reports)


def test_load_is_idempotent(spark, deliveries, tmp_path):
    def load_and_read_tables():
        load.load_star_schema(spark, str(tmp_path), *deliveries)
        return [
            sql(tmp_path, f"FROM {name}") for name in ("reviews", "products", "users")
        ]

    for first, second in zip(load_and_read_tables(), load_and_read_tables()):
        assert_same_rows(first, second)
    assert as_tuples(
        sql(tmp_path, "SELECT count(*) - count(DISTINCT review_id) FROM reviews")
    ) == [(0,)]


def test_ids_and_samples_are_independent_of_input_split_size(
    spark, deliveries, tmp_path
):
    def load_sample(split_bytes):
        session = spark.newSession()
        session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
        load.load_star_schema(session, str(tmp_path), *deliveries, fraction=0.3)
        return sql(tmp_path, "FROM reviews")

    assert_same_rows(load_sample("20k"), load_sample("128m"))


def test_load_accepts_converted_dumps(spark, shop, tmp_path):
    summary = as_tuples(refresh.load_dumps(spark, shop, str(tmp_path)))
    inputs = (str(tmp_path), f"{tmp_path}/converted/products")
    assert_same_rows(
        load.load_star_schema(spark, f"{tmp_path}/again", *inputs), summary
    )
    assert_same_rows(
        *(sql(tmp_path / store, "FROM reviews") for store in ("tables", "again"))
    )


@pytest.mark.parametrize("user_key", ["reviewerID", "reviewer_id"])
def test_read_delivery_accepts_field_aliases_and_preserves_unknown_fields(
    spark, tmp_path, user_key
):
    (tmp_path / "reviews").write_text(
        json.dumps({user_key: "u", "asin": "A", "image": ["x"]})
    )
    actual_df = read_delivery(spark, str(tmp_path), "reviews").select(
        "reviewer_id", "other_fields"
    )
    assert as_tuples(actual_df) == [("u", '{"image":["x"]}')]


@pytest.mark.parametrize(
    "text", ['{"name": "something else"}', '{"asin": "A"}\nno JSON']
)
def test_unrecognized_input_fails_without_overwriting_tables(
    spark, deliveries, tmp_path, text
):
    tables = write_tables(tmp_path / "shop", reviews=[{"review_id": 1}])
    (tmp_path / "unknown").write_text(text)
    with pytest.raises(ValueError, match="unknown"):
        load.load_star_schema(spark, tables, deliveries[0], str(tmp_path / "unknown"))
    assert len(read_table_records(tables, "reviews")) == 1


@pytest.mark.parametrize(
    ("kind", "early", "late"),
    [
        ("reviews", DECLARED_SCHEMA_REVIEW, RAW_DUMP_REVIEW),
        ("reviews", RAW_DUMP_REVIEW, DECLARED_SCHEMA_REVIEW),
        ("reviews", RAW_DUMP_REVIEW, CONVERTED_DUMP_REVIEW),
        ("reviews", CONVERTED_DUMP_REVIEW, {"asin": "A"}),
        ("reviews", DECLARED_SCHEMA_REVIEW, UNKNOWN_SCHEMA_REVIEW),
        ("products", PRODUCT_RECORD, {"asin": "B", "sales_rank": "8 in Home"}),
        ("products", PRODUCT_RECORD, RAW_DUMP_REVIEW),
        ("products", PRODUCT_RECORD, {"sku": "B", "title": "Desk", "cost": 3}),
    ],
)
def test_late_schema_drift_fails_without_overwriting_tables(
    spark, deliveries, tmp_path, kind, early, late
):
    tables = write_tables(tmp_path / "shop", reviews=[{"review_id": 1}])
    inputs = dict(zip(["reviews", "products"], deliveries))
    inputs[kind] = write_two_files(tmp_path / "mixed", early, late)
    with pytest.raises(ValueError, match="Record 1501 of .* layout"):
        load.load_star_schema(spark, tables, **inputs)
    assert len(read_table_records(tables, "reviews")) == 1


def test_schema_detection_ignores_sparse_records(spark, tmp_path):
    input_path = write_two_files(
        tmp_path / "sparse", {"asin": "A", "overall": 5.0}, RAW_DUMP_REVIEW
    )
    actual_df = (
        read_delivery(spark, input_path, "reviews")
        .groupBy("reviewer_id", "review_text")
        .count()
    )
    assert_same_rows(actual_df, [(None, None, 1500), ("u", "fine", 1)])


def test_every_line_is_parsed_or_quarantined(spark, tmp_path):
    # Synthetic lines that stress JSON parser limits, plus one line containing two records.
    extreme_values = [
        f'"{"x" * 21_000_000}"',
        "[" * 1200 + "]" * 1200,
        "9" * 1200,
        f'{{"{"k" * 60_000}": 1}}',
    ]
    lines = [f'{{"asin": "A", "more": {value}}}' for value in [*extreme_values, "1"]]
    tables = write_tables(
        tmp_path, review_lines=make_line_records([*lines, "({'a': 1}), ({'b': 2})"])
    )
    parsed = dict(
        as_tuples(ingest.convert_review_dump(spark, tables).select("line_no", "asin"))
    )
    quarantined = dict(
        as_tuples(ingest.dump_quarantine(spark, tables).select("line_no", "reason"))
    )
    assert set(parsed.values()) == {"A"} and set(quarantined.values()) == {"malformed"}
    assert sorted([*parsed, *quarantined]) == [1, 2, 3, 4, 5, 6]
    streamed_df = JOBS["stream_dump_ingest"](spark, tables).select("line_no", "is_good")
    assert_same_rows(
        streamed_df, [(line_no, line_no in parsed) for line_no in range(1, 7)]
    )


def test_sampled_load_keeps_only_referenced_users_and_products(
    spark, deliveries, tmp_path
):
    load.load_star_schema(spark, str(tmp_path), *deliveries, fraction=0.05)
    reviews = read_table_records(tmp_path, "reviews")
    reviewer_ids = {review["user_id"] for review in reviews}
    assert 10 < len(reviews) < 60
    assert {
        user["user_id"] for user in read_table_records(tmp_path, "users")
    } == reviewer_ids
    assert not as_tuples(
        sql(tmp_path, "FROM products ANTI JOIN reviews USING (product_id)")
    )
    assert dashboard.reviewer_profiles(spark, str(tmp_path)).count() == len(
        reviewer_ids - {None}
    )


def test_sampling_treats_duplicates_independently_and_is_reproducible(spark, tmp_path):
    duplicate_reviews = [{"reviewer_id": "same", "asin": "HOT"}] * 4000
    unique_reviews = [{"reviewer_id": f"u{n}", "asin": f"P{n}"} for n in range(4000)]
    catalogue = [{"line_no": n, "asin": f"P{n}"} for n in range(4000)]
    tables = write_tables(
        tmp_path / "in",
        raw_reviews=duplicate_reviews + unique_reviews,
        raw_products=catalogue,
    )

    output = tmp_path / "out"
    sample_counts = Counter(
        row[1] for row in as_tuples(load.sample_reviews(spark, tables, str(output)))
    )
    assert 140 < sample_counts["HOT"] < 260
    assert 140 < len(sample_counts) < 260
    assert {row["asin"] for row in read_table_records(output, "raw_products")} == set(
        sample_counts
    ) - {"HOT"}
    assert len(read_table_records(output, "reviewers")) == len(sample_counts)

    assert (
        Counter(row[1] for row in as_tuples(load.sample_reviews(spark, tables)))
        == sample_counts
    )
    assert (
        Counter(row[1] for row in as_tuples(load.sample_reviews(spark, tables, seed=1)))
        != sample_counts
    )


@pytest.mark.parametrize(
    "job", ["sample_reviews", "stream_clean_reviews", "stream_dedupe_reviews"]
)
def test_job_rejects_output_path_that_overwrites_input(spark, tmp_path, job):
    tables = write_tables(tmp_path, raw_reviews=[{"asin": "kept"}])
    with pytest.raises(ValueError, match="own input"):
        JOBS[job](spark, tables, f"file://{tables}/")
    assert len(read_table_records(tables, "raw_reviews")) == 1
