"""Scale the shuffle partition count with input size to keep per-task memory bounded.

Adaptive query execution sizes tasks by compressed bytes and never exceeds the session's shuffle
partition count. Narrow rows expand to tens of times their compressed size when sorted or grouped.
"""

import math

from pyspark.sql import DataFrame

from salesloom.operators.lookups import scanned_bytes

# Target on-disk bytes per task, roughly a few hundred thousand order lines.
TASK_BYTES = 4 * 2**20


def estimate_task_count(table: DataFrame) -> int | None:
    """Estimate the number of tasks for a stored table from its size.

    Returns None if the default parallelism is sufficient or the size is unknown.
    """
    task_count = math.ceil((scanned_bytes(table) or 0) / TASK_BYTES)
    return (
        task_count
        if task_count > table.sparkSession.sparkContext.defaultParallelism
        else None
    )


def spread(df: DataFrame, tasks: int | None, *keys: str) -> DataFrame:
    """Repartition by `keys` into `tasks` partitions, if `tasks` is set.

    A subsequent join or aggregation on the same keys reuses this shuffle.
    """
    return df.repartition(tasks, *keys) if tasks else df
