"""Select and normalize the document columns that all operators read from an input table."""

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesloom.operators.lookups import broadcast_if_small
from salesloom.scratch import materialize


def text_or_empty() -> Column:
    """Return the `text` column as a string, replacing null with an empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def text_key() -> Column:
    """Hash the text to distinguish rows with a duplicate or null `doc_id` but different text."""
    return F.xxhash64(text_or_empty()).alias("text_key")


def select_id_and_text(docs_df: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select `doc_id` as a long and `text_or_empty` as `text`, followed by any `extra_cols`."""
    return docs_df.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text"), *extra_cols
    )


def select_id_and_valid_text(
    docs_df: DataFrame, *extra_cols: Column | str
) -> DataFrame:
    """Like `select_id_and_text`, but replace invalid UTF-8 bytes with U+FFFD."""
    return select_id_and_text(docs_df, *extra_cols).withColumn(
        "text", F.make_valid_utf8("text")
    )


def with_storage_position(docs_df: DataFrame) -> DataFrame | None:
    """Like `select_id_and_valid_text`, but add `position`, the approximate byte offset of the text.

    A sorted table's order is preserved by its Parquet file names and the row order within each
    file. Returns None if the input is not a scan of such files.
    """
    try:
        metadata = docs_df.metadataColumn("_metadata")
        location_cols = metadata["file_path"].alias("file"), metadata[
            "row_index"
        ].alias("row")
        rows_df = select_id_and_valid_text(docs_df, *location_cols)
    except AnalysisException:
        return None
    file_sizes_df = rows_df.groupBy("file").agg(
        F.sum(F.octet_length("text") + 1).alias("bytes"),
        (F.max("row") + 1).alias("rows"),
    )
    # The unpartitioned window has only one small row per file. Path length is in the sort key
    # because file names gain a digit from the 100,000th file on.
    sort_cols = F.regexp_replace("file", "[^/]*$", ""), F.length("file"), "file"
    file_offset = F.sum("bytes").over(Window.orderBy(*sort_cols)) - F.col("bytes")
    file_offsets_df = broadcast_if_small(
        materialize(file_sizes_df.withColumn("before", file_offset))
    )
    position = F.col("before") + F.floor(F.col("row") / F.col("rows") * F.col("bytes"))
    return rows_df.join(file_offsets_df, "file").select(
        "doc_id", "text", position.alias("position")
    )
