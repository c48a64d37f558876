"""Lossless CSV and JSON Lines readers and writers, and a raw line reader for external CSVs."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from salesloom.functions.csv_fields import QUOTE_OPTIONS

_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}

# RFC 4180 quoting and no trimming. Null is an empty field; an empty string is a pair of quotes.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    **QUOTE_OPTIONS,
    **_TIMESTAMP_OPTIONS,
}

# Multiline CSV files are not splittable, so cap the size of each file.
MAX_CSV_RECORDS_PER_FILE = 1_000_000


def to_single_partition(
    report_df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Move a small report into one sorted partition. Not for tables that grow with sales volume."""
    return report_df.repartition(1).sortWithinPartitions(*order_by)


def write_csv(frame: DataFrame, path: str) -> None:
    """Write one or more CSV files per partition, each with a header, to a new directory."""
    frame.write.options(**_CSV_OPTIONS, maxRecordsPerFile=MAX_CSV_RECORDS_PER_FILE).csv(
        path
    )


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read files written by `write_csv`. Fails on a header mismatch or a malformed record."""
    # Spark reads even a quoted value as null if it equals `nullValue` (empty string by default).
    # A random sentinel matches no real value, so only unquoted empty fields become null.
    strict_options = {
        "nullValue": uuid.uuid4().hex,
        "enforceSchema": "false",
        "mode": "FAILFAST",
    }
    return (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS, **strict_options, multiLine="true")
        .csv(path)
    )


def write_json(frame: DataFrame, path: str) -> None:
    """Write JSON Lines files, including null fields, to a new directory."""
    frame.write.options(**_TIMESTAMP_OPTIONS, ignoreNullFields="false").json(path)


def read_json(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read files written by `write_json`. Fails on a malformed record."""
    return (
        spark.read.schema(schema)
        .options(**_TIMESTAMP_OPTIONS, mode="FAILFAST")
        .json(path)
    )


def read_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read each line as `file_name` and `line_text`. Pass `spark.read` or `spark.readStream`."""
    return reader.text(path, lineSep="\n").select(
        F.col("_metadata.file_name").alias("file_name"),
        F.rtrim("value", F.lit("\r")).alias("line_text"),
    )
