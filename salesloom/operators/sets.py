"""Set operations on DataFrames."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames, matching columns by name rather than position."""
    return reduce(lambda left, right: left.unionByName(right), dfs)
