"""Cleaning of label tables that may contain nulls, duplicates and conflicting labels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deduplicate_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return one binary `label` per `doc_id`, dropping nulls and resolving conflicts to 1."""
    label = (F.col(column).cast("int") > 0).cast("int").alias("label")
    non_null_labels = labels.select(F.col("doc_id").cast("long"), label).dropna()
    return non_null_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
