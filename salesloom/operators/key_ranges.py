"""Key range filters that enable data skipping when scanning a large table for a small batch."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesloom.functions.sql_text import identifier

MAX_RANGES = 32

_MAX_BLOCKS = 4_096
_BLOCK_BITS = 6


def prune_by_key_ranges(df: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Filter `df` to at most `MAX_RANGES` ranges of `key` that cover all the ids in `batch`.

    Ids increase over time, so a table's files cover disjoint ranges and the scan can skip files
    in the gaps. A single old id in a batch of recent ones only adds one narrow range.
    """
    predicates = [
        f"{identifier(key)} BETWEEN {low}L AND {high}L"
        for low, high in _compute_key_ranges(batch, key)
    ]
    return df.filter(" OR ".join(predicates) or "false")


def _compute_key_ranges(batch: DataFrame, key: str) -> list[tuple[int, int]]:
    """Merge the batch's key blocks into ranges, splitting only at the widest gaps."""
    blocks = _collect_block_bounds(batch, key)
    indices_by_gap = sorted(
        range(1, len(blocks)), key=lambda i: blocks[i - 1][1] - blocks[i][0]
    )
    split_points = sorted({0, *indices_by_gap[: MAX_RANGES - 1], len(blocks)})
    return [
        (blocks[start][0], blocks[end - 1][1]) for start, end in pairwise(split_points)
    ]


def _collect_block_bounds(
    batch: DataFrame, key: str, bits: int = _BLOCK_BITS
) -> list[tuple[int, int]]:
    """Collect the min and max key per block, widening blocks until at most `_MAX_BLOCKS` remain."""
    blocks = batch.dropna(subset=[key]).groupBy(F.shiftright(key, bits))
    bounds = blocks.agg(F.min(key), F.max(key)).take(_MAX_BLOCKS + 1)
    if len(bounds) > _MAX_BLOCKS:
        return _collect_block_bounds(batch, key, bits + _BLOCK_BITS)
    return sorted((low, high) for _, low, high in bounds)
