"""Size-checked broadcast hints for lookup tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# On-disk size. Parquet may expand tenfold in memory, which still fits on every executor.
MAX_BROADCAST_BYTES = 16 * 2**20


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether a stored table fits the broadcast limit; False if size is unknown (e.g. JDBC)."""
    return _estimate_size_bytes(table) <= MAX_BROADCAST_BYTES


def is_auto_broadcast(df: DataFrame) -> bool:
    """Return whether `df` is within the session's `autoBroadcastJoinThreshold`."""
    return (
        _estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to a small stored table to avoid shuffling the other side of a join.

    Larger tables use a shuffle join, where adaptive query execution splits skewed partitions.
    """
    return F.broadcast(table) if fits_broadcast(table) else table


def scanned_bytes(df: DataFrame) -> int | None:
    """Return the total on-disk size of the tables `df` reads, or None if any size is unknown."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    total_bytes = sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )
    return (
        total_bytes
        if total_bytes < df.sparkSession._jconf.defaultSizeInBytes()
        else None
    )


def _estimate_size_bytes(df: DataFrame) -> int:
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
