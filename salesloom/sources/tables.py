"""Load the order database tables as DataFrames that conform to their declared schemas."""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from functools import cache, lru_cache
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from salesloom import schemas
from salesloom.functions.sql_text import identifier
from salesloom.sources.files import FilePath
from salesloom.sources.lake import resolve_read_path
from salesloom.sources.order_store import ORDER_STORE, OrderStore

# Column metadata key that stores the new name to apply on read.
_RENAME_METADATA_KEY = "salesloom.read_as"


class SchemaError(ValueError):
    """A source table is missing a declared column."""


class SalesTables:
    """Looks up tables by name, as in `tables["order_header"]`, loading each on first access."""

    def __init__(self, load_table: Callable[[str], DataFrame]):
        self._open_table = cache(load_table)

    @classmethod
    def in_folder(cls, spark: SparkSession, directory: str) -> Self:
        """Load the Parquet tables in a directory, such as the raw zone, using `read_table`."""
        return cls(lambda name: read_table(spark, directory, name))

    @classmethod
    def of(cls, dataframes: Mapping[str, DataFrame]) -> Self:
        """Wrap existing DataFrames, keyed by table name."""
        return cls(dataframes.__getitem__)

    def __getitem__(self, name: str) -> DataFrame:
        return self._open_table(name)

    def pick(self, names: Iterable[str]) -> dict[str, DataFrame]:
        return {name: self[name] for name in names}

    def replacing(self, **overrides: DataFrame) -> Self:
        """Return a copy with the given tables overridden."""
        return type(self)(
            lambda name: overrides[name] if name in overrides else self[name]
        )

    def register_views(self, names: Iterable[str]) -> None:
        """Register each table as a temporary view of the same name."""
        for name in names:
            self[name].createOrReplaceTempView(identifier(name))


@dataclass(frozen=True)
class ParquetFolder:
    """A source whose tables are Parquet files in one directory."""

    folder: str

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read a table with its stored schema. Raw zone orders include later incremental loads."""
        snapshot_df = self.read_snapshot(spark, table)
        if table == "order_header":
            store = OrderStore(spark, f"{self.folder}/{ORDER_STORE}")
            if store.grew_from(snapshot_df):
                return store.read().drop("extracted_at")
        return snapshot_df

    def read_snapshot(self, spark: SparkSession, table: str) -> DataFrame:
        """Read only the table's snapshot files, ignoring incremental loads."""
        path = resolve_table_path(spark, self.folder, table)
        if (location := FilePath(spark, path)).exists():
            return spark.read.schema(
                _read_cached_schema(spark, path, location.stamp())
            ).parquet(path)
        return spark.read.parquet(path)


def resolve_table_path(spark: SparkSession, directory: str, name: str) -> str:
    """Return the table's path: `<name>.parquet` if it exists, otherwise the `<name>` directory."""
    parquet_path = f"{directory}/{name}.parquet"
    if FilePath(spark, parquet_path).exists():
        return parquet_path
    return resolve_read_path(spark, f"{directory}/{name}")


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """Read a Parquet table with all its stored columns and apply `conform_to_schema`."""
    return conform_to_schema(ParquetFolder(directory).read(spark, name), name)


def with_rename_metadata(df: DataFrame, renames: Mapping[str, str]) -> DataFrame:
    """Store renames as column metadata, which survives a copy, for `conform_to_schema` to apply."""
    new_names = {column.lower(): name for column, name in renames.items()}
    for column in df.columns:
        if column.lower() in new_names:
            df = df.withMetadata(
                column, {_RENAME_METADATA_KEY: new_names[column.lower()]}
            )
    return df


def conform_to_schema(df: DataFrame, name: str) -> DataFrame:
    """Rename, cast and reorder columns to match the schema declared for table `name`, if any.

    Columns are matched using `normalize_column_name`; use `with_rename_metadata` for names that
    differ further. A missing column raises `SchemaError`, and extra columns are appended unchanged.
    """
    if any(_RENAME_METADATA_KEY in field.metadata for field in df.schema):
        df = df.toDF(
            *(
                field.metadata.get(_RENAME_METADATA_KEY, field.name)
                for field in df.schema
            )
        )
    target_schema = schemas.SCHEMAS_BY_TABLE.get(name, StructType())
    if df.dtypes[: len(target_schema)] == [
        (f.name, f.dataType.simpleString()) for f in target_schema
    ]:
        return df

    by_normalized_name = {
        normalize_column_name(column): column for column in df.columns
    }
    column_map = {
        target: (
            target
            if target in df.columns
            else by_normalized_name.get(normalize_column_name(target))
        )
        for target in target_schema.names
    }
    if missing := [target for target, column in column_map.items() if column is None]:
        raise SchemaError(f"Table {name} lacks the columns {', '.join(missing)}")
    return df.select(
        *(
            F.col(identifier(column_map[f.name])).cast(f.dataType).alias(f.name)
            for f in target_schema
        ),
        *(
            identifier(column)
            for column in df.columns
            if column not in column_map.values()
        ),
    )


def normalize_column_name(column: str) -> str:
    """Lowercase a name and remove underscores, so `SalesOrderID` matches `sales_order_id`."""
    return column.replace("_", "").lower()


@lru_cache(maxsize=256)
def _read_cached_schema(
    spark: SparkSession, path: str, stamp: tuple[int, int]
) -> StructType:
    """Return the Parquet schema, cached until `stamp` changes since inference runs a Spark job."""
    return spark.read.parquet(path).schema
