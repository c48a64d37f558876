"""Data skew handling for hot keys, which have too many rows for one task.

Hot keys are detected by sampling. The sample only determines which execution path a row takes:
every row is processed either way, so results never depend on the sample.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesloom.operators.lookups import broadcast_if_small, is_auto_broadcast
from salesloom.operators.sets import union_all
from salesloom.operators.task_sizes import spread
from salesloom.scratch import materialize

HOT_ROWS = 10_000
MAX_LISTED_KEYS = 1_000

# Expected sampled rows for a key at the row limit; enough to reliably detect one twice that size.
_SAMPLED_ROWS_AT_LIMIT = 100


def split_hot_keys(
    df: DataFrame, key: str, max_rows: int, counted: DataFrame | None = None
) -> tuple[DataFrame, DataFrame | None]:
    """Split `df` into non-hot and hot rows, where a hot key has more than about `max_rows` rows.

    The second result is None when no key is hot, so callers can skip their skew handling. The
    `key` column must have no nulls. Pass `counted` to estimate key counts from a cheaper scan.

    Up to `MAX_LISTED_KEYS` hot keys use an IN filter. Larger sets are materialized and joined.
    """
    key_sizes = _estimate_hot_key_sizes(
        df if counted is None else counted, key, max_rows
    )
    hottest_keys = _collect_hottest_keys(key_sizes)
    if not hottest_keys:
        return df, None
    if len(hottest_keys) <= MAX_LISTED_KEYS:
        is_hot = F.col(key).isin(hottest_keys)
        return df.filter(~is_hot), df.filter(is_hot)
    hot_keys_df = materialize(key_sizes.select(key))
    return df.join(hot_keys_df, key, "left_anti"), df.join(
        hot_keys_df, key, "left_semi"
    )


def join_many_to_one(
    many_df: DataFrame,
    one_df: DataFrame,
    key: str,
    how: str = "inner",
    counted: DataFrame | None = None,
    per_key: Callable[[DataFrame], DataFrame] = lambda df: df,
    tasks: int | None = None,
    prefer_broadcast: bool = True,
) -> DataFrame:
    """Inner- or left-join a possibly skewed `many_df` to `one_df`, which has one row per key.

    The hottest keys use a broadcast join, so their rows are not shuffled. Any remaining hot keys
    are salted. Pass `counted` to estimate key counts from a cheaper scan. `per_key` is a transform
    that groups by the join key; it is applied to each join branch, so it reuses the join's shuffle.
    If set, `tasks` is the partition count for that shuffle and overrides the session default.

    Auto-broadcasting `one_df` avoids the shuffle but gives each task a whole input split of
    `many_df`. If the joined rows are held in memory, disable `prefer_broadcast` to enforce `tasks`.
    """
    if (prefer_broadcast or not tasks) and is_auto_broadcast(one_df):
        return per_key(many_df.join(one_df, key, how))
    key_sizes = _estimate_hot_key_sizes(
        many_df if counted is None else counted, key, HOT_ROWS
    )
    if not (hottest_keys := _collect_hottest_keys(key_sizes)):
        return per_key(_shuffled_join(many_df, one_df, [key], how, tasks))
    is_hottest = F.col(key).isin(hottest_keys)
    broadcast_joined = many_df.filter(is_hottest).join(
        F.broadcast(one_df.filter(is_hottest)), key, how
    )
    remaining = many_df.filter(~is_hottest | F.isnull(key))
    if len(hottest_keys) <= MAX_LISTED_KEYS:
        shuffle_joined = _shuffled_join(remaining, one_df, [key], how, tasks)
    else:
        shuffle_joined = _salted_join(
            remaining, one_df, key, how, key_sizes.filter(~is_hottest), tasks
        )
    return union_all(map(per_key, [shuffle_joined, broadcast_joined]))


def _shuffled_join(
    many_df: DataFrame, one_df: DataFrame, keys: list[str], how: str, tasks: int | None
) -> DataFrame:
    many_df = spread(many_df, tasks, *keys)
    one_df = spread(one_df, tasks, *keys)
    # Without the merge hint, Spark may still broadcast all of `one_df` to every task.
    return many_df.join(one_df.hint("merge") if tasks else one_df, keys, how)


def _salted_join(
    many_df: DataFrame,
    one_df: DataFrame,
    key: str,
    how: str,
    key_sizes: DataFrame,
    tasks: int | None,
) -> DataFrame:
    """Join with each hot key salted in proportion to its size, replicating its `one_df` row."""
    salt_counts = broadcast_if_small(
        materialize(key_sizes.select(key, F.ceil("excess").alias("_salts")))
    )
    num_salts = F.coalesce("_salts", F.lit(1))
    row_hash = F.xxhash64(F.struct("*").cast("string"))
    row_salt = F.when(num_salts > 1, F.pmod(row_hash, num_salts)).otherwise(0)
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    salted, replicated = (
        df.join(salt_counts, key, "left").withColumn("_salt", salt).drop("_salts")
        for df, salt in ((many_df, row_salt), (one_df, all_salts))
    )
    return _shuffled_join(salted, replicated, [key, "_salt"], how, tasks).drop("_salt")


def _estimate_hot_key_sizes(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Return the hot keys with `excess`, their estimated row count as a multiple of `max_rows`."""
    fraction = _SAMPLED_ROWS_AT_LIMIT / max(max_rows, _SAMPLED_ROWS_AT_LIMIT)
    sample = df.select(key).dropna().sample(fraction, seed=1)
    threshold = fraction * max_rows
    hot_key_counts = sample.groupBy(key).count().filter(F.col("count") > threshold)
    return hot_key_counts.select(
        key, (F.col("count") / max(threshold, 1)).alias("excess")
    )


def _collect_hottest_keys(key_sizes: DataFrame) -> list[int]:
    """Collect up to `MAX_LISTED_KEYS` + 1 hot keys to the driver, largest first."""
    return [
        key for key, _ in key_sizes.orderBy(F.desc("excess")).take(MAX_LISTED_KEYS + 1)
    ]
