"""Test helpers for writing small tables, querying them with DuckDB, and comparing results."""

import hashlib
import math
import uuid
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

TEXT = pa.string()
TEXTS = pa.list_(pa.string())
LONG = pa.int64()
STYLE_TYPE = pa.struct({"color": TEXT, "size": TEXT})
LINE_FIELDS = {"line_no": LONG, "line_text": TEXT}
REVIEW_FIELDS = {
    "overall": pa.float64(),
    "review_text": TEXT,
    "summary": TEXT,
    "verified": pa.bool_(),
    "style": STYLE_TYPE,
    "unix_review_time": LONG,
}
PRODUCT_FIELDS = {
    **dict.fromkeys(
        ["title", "brand", "main_cat", "sales_rank", "tech1", "tech2"], TEXT
    ),
    **dict.fromkeys(["description", "also_buy", "also_view"], TEXTS),
}
TABLE_SCHEMAS = {
    "reviews": {
        "review_id": LONG,
        "user_id": TEXT,
        "product_id": TEXT,
        "helpful_votes": pa.int32(),
        "review_date": pa.date32(),
        **REVIEW_FIELDS,
    },
    "raw_reviews": {
        **dict.fromkeys(
            ["reviewer_id", "asin", "reviewer_name", "vote", "review_time"], TEXT
        ),
        **REVIEW_FIELDS,
    },
    "products": {
        "listing_id": LONG,
        "product_id": TEXT,
        "price": pa.float64(),
        "similar_item": TEXTS,
        **PRODUCT_FIELDS,
    },
    "raw_products": {
        "line_no": LONG,
        "asin": TEXT,
        "price": TEXT,
        "similar_item": TEXT,
        **PRODUCT_FIELDS,
    },
    "reviewers": {"user_id": TEXT, "reviewer_name": TEXT},
    "review_lines": LINE_FIELDS,
    "product_lines": LINE_FIELDS,
    "stop_words": {"word": TEXT, "list_name": TEXT},
    "embeddings": {"vec_id": LONG, "embedding": pa.list_(pa.float32())},
}


def append_table_file(folder, table_name, records):
    """Append records to a table as a new Parquet file. Missing columns are written as null."""
    table_dir = Path(folder, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(
        list(records), pa.schema(TABLE_SCHEMAS[table_name])
    )
    file_path = table_dir / f"{uuid.uuid4().hex}.parquet"
    pq.write_table(arrow_table, file_path)
    return file_path


def write_tables(folder, **tables):
    """Write all tables to `folder` and return its path. Omitted tables are written empty."""
    for table_name in TABLE_SCHEMAS:
        append_table_file(folder, table_name, tables.get(table_name, []))
    return str(folder)


def frame(spark, rows, schema_ddl):
    """Create a DataFrame via Arrow, avoiding the Python worker a list-backed one would need."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def is_held_out(review_id):
    return (
        int(hashlib.md5(f"{review_id}:1234".encode()).hexdigest()[:8], 16) % 10_000
        >= 8_000
    )


def is_finite(number):
    return number is not None and math.isfinite(number)


def add_sequential_ids(id_column, records):
    return [{id_column: row_id, **record} for row_id, record in enumerate(records, 1)]


def make_line_records(texts):
    return add_sequential_ids("line_no", [{"line_text": text} for text in texts])


def sql(folder, query):
    """Run a DuckDB query over the Parquet tables in `folder` and return an Arrow table."""
    with duckdb.connect() as connection:
        for table_path in Path(folder).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS FROM '{file_pattern}'"
            )
        return connection.sql(query).to_arrow_table()


def read_table_records(folder, table_name):
    return as_dicts(sql(folder, f"FROM {table_name}"))


def stop_words(folder, *list_names):
    return {
        row["word"]
        for row in read_table_records(folder, "stop_words")
        if row["list_name"] in list_names
    }


def as_arrow(result):
    return result if isinstance(result, pa.Table) else result.toArrow()


def as_dicts(result):
    return as_arrow(result).to_pylist()


def as_tuples(result):
    """Convert a DataFrame or Arrow table to a list of tuples. Lists are returned unchanged."""
    if isinstance(result, list):
        return result
    return list(zip(*[column.to_pylist() for column in as_arrow(result).columns]))


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that the rows match, ignoring order. NaN equals NaN and differs from null."""
    actual, expected = (
        sorted(as_tuples(result), key=_sort_key) for result in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _values_equal(
            actual_row, expected_row, tolerance
        ), f"{actual_row} is not {expected_row}"


def assert_matches_sql(result, folder, query):
    actual = as_arrow(result)
    expected = sql(folder, query)
    assert actual.column_names == expected.column_names
    for actual_type, expected_type in zip(actual.schema.types, expected.schema.types):
        assert actual_type.id == expected_type.id
    assert_same_rows(actual, expected)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _sort_key(row):
    non_float_values = [value for value in row if not isinstance(value, float)]
    return repr(non_float_values), repr(
        [round(v, 6) if isinstance(v, float) else None for v in row]
    )


def _values_equal(left, right, tolerance):
    if isinstance(left, float) and isinstance(right, float | int):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-12, abs_tol=tolerance)
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(
            _values_equal(*pair, tolerance) for pair in zip(left, right)
        )
    return left == right
