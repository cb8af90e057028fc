"""Read and write named tables in a folder or through a Spark connector.

For folders, ``read_table`` also resolves the output of merge and streaming jobs: the latest version
of a table, the latest generation of tables committed together, and upsert tables.
"""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starsift.sessions import run_concurrently
from starsift.sources import files, schemas
from starsift.sources.versions import KeyedTable, Snapshots


@dataclass(frozen=True)
class Store:
    """The storage location, format and options for a set of tables.

    By default the table ``reviews`` is the file or folder ``<location>/reviews.<format>``. For a
    connector that identifies tables by an option, such as a document store's ``collection``, set
    ``table_option`` to that option's name. ``options`` are passed to every read and write.
    """

    location: str = ""
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    table_option: str | None = None

    def path(self, table: str) -> str:
        return f"{self.location.rstrip('/')}/{table}.{self.format}"

    def versions_path(self, table: str) -> str:
        return f"{self.location.rstrip('/')}/{table}.versions"

    def keyed_path(self, table: str) -> str:
        return f"{self.location.rstrip('/')}/{table}.keyed"

    def generations_path(self) -> str:
        return f"{self.location.rstrip('/')}/generations"

    def paths(self, table: str) -> list[str]:
        """Return all candidate paths for the table."""
        return [self.path(table), self.versions_path(table), self.keyed_path(table)]

    def options_for(self, table: str) -> dict[str, str]:
        table_options = (
            {self.table_option: table}
            if self.table_option
            else {"path": self.path(table)}
        )
        return {**self.options, **table_options}


# A plain string is shorthand for a folder of Parquet tables.
Tables = Store | str


def as_store(tables: Tables) -> Store:
    return tables if isinstance(tables, Store) else Store(str(tables))


def has_table(spark: SparkSession, tables: Tables, name: str) -> bool:
    """Return whether the table exists. An empty connector table is treated as missing."""
    store = _resolve_store(spark, tables, name)
    if store.table_option:
        return not read_table(spark, store, name).isEmpty()
    paths = (store.path(name), store.keyed_path(name))
    return any(files.exists(spark, path) for path in paths) or _is_versioned(
        spark, store, name
    )


def fingerprint_tables(spark: SparkSession, tables: Tables, *names: str) -> str:
    """Return a fingerprint for change detection. Connector tables are always treated as changed."""
    store = as_store(tables)
    if store.table_option:
        return uuid.uuid4().hex
    paths = [
        path
        for name in names
        for path in _resolve_store(spark, store, name).paths(name)
    ]
    return files.fingerprint(spark, *paths)


def read_table(
    spark: SparkSession,
    tables: Tables,
    name: str,
    schema: StructType | str | None = None,
) -> DataFrame:
    """Read a table with the given schema, falling back to its declared, then its stored schema."""
    store = _resolve_store(spark, tables, name)
    schema = schema or schemas.SCHEMAS_BY_TABLE.get(name)
    if _is_versioned(spark, store, name):
        return Snapshots(spark, store.versions_path(name), schema).read()
    if not store.table_option and (
        keyed_table := KeyedTable.find(spark, store.keyed_path(name))
    ):
        target_schema = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        )
        return (
            keyed_table.read().to(target_schema)
            if target_schema
            else keyed_table.read()
        )
    return spark.read.load(
        format=store.format, schema=schema, **store.options_for(name)
    )


def resolve_users_table(spark: SparkSession, tables: Tables) -> str:
    """Return ``users`` (the load job's name for the table) if it exists, else ``reviewers``."""
    return "users" if has_table(spark, tables, "users") else "reviewers"


def get_output_store(spark: SparkSession, folder: str, inputs: Tables) -> Store:
    """Return the output store, rejecting the input location because table names would collide."""
    input_store = as_store(inputs)
    if not input_store.table_option and files.is_same_location(
        spark, folder, input_store.location
    ):
        raise ValueError(f"Writing to {folder} would change the job's own input tables")
    return Store(folder)


def write_table(rows: DataFrame, tables: Tables, name: str) -> DataFrame:
    """Overwrite a table and read it back."""
    spark = rows.sparkSession
    store = _resolve_store(rows.sparkSession, tables, name)
    is_keyed = not store.table_option and files.exists(spark, store.keyed_path(name))
    if is_keyed or _is_versioned(spark, store, name):
        return publish_table(rows, store.location, name)
    rows.write.save(format=store.format, mode="overwrite", **store.options_for(name))
    return spark.read.load(
        format=store.format, schema=rows.schema, **store.options_for(name)
    )


def publish_table(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Atomically replace a table with a new version and read it back.

    The rows may be derived from the table itself. Older files are retained but no longer read.
    """
    spark = rows.sparkSession
    return Snapshots(
        spark, _resolve_store(spark, folder, name).versions_path(name)
    ).publish(rows)


def publish_tables(
    spark: SparkSession, folder: str, tables: Mapping[str, DataFrame]
) -> None:
    """Atomically replace several tables: either all of them are committed or none is."""
    generations = Snapshots(spark, Store(folder).generations_path())
    existing_paths = files.glob_paths(spark, generations.path("*"))
    latest_generation = max(
        (int(path.rpartition("=")[2]) for path in existing_paths), default=0
    )
    location = generations.path(latest_generation + 1)
    writes = [partial(write_table, df, location, name) for name, df in tables.items()]
    run_concurrently(spark, *writes)
    files.write_text(spark, f"{location}/_SUCCESS", "")


def _resolve_store(spark: SparkSession, tables: Tables, name: str) -> Store:
    """Return the latest committed generation containing the table, or else the base store."""
    store = as_store(tables)
    if store.table_option:
        return store
    generations = Snapshots(spark, store.generations_path())
    candidates = (
        Store(generations.path(version))
        for version in sorted(generations.versions)[::-1]
    )
    return next(
        (
            candidate
            for candidate in candidates
            if files.exists(spark, candidate.path(name))
        ),
        store,
    )


def _is_versioned(spark: SparkSession, store: Store, name: str) -> bool:
    return not store.table_option and bool(
        Snapshots(spark, store.versions_path(name)).versions
    )
