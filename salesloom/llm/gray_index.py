"""Hamming-distance search over 64-bit fingerprints using a hierarchical Gray-code index.

Fingerprints sorted by Gray rank share many bits with their neighbours. Consecutive fingerprints are
grouped into nodes, and consecutive nodes into parent nodes, each storing the bits common to all its
members. If the common bits of two nodes already differ in too many positions, no edge can exist
between them, so all their pairs are pruned at once.

Fingerprints within distance d match on at least one of d + 1 bit blocks. There is one index per
block, rotated so that block comes first, and node pairs with no common leading block are also
pruned. Spark traverses the levels above the pages; each task traverses the levels within page pairs.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesloom.llm.workers import Batches, map_batches, iter_sorted_groups
from salesloom.operators.lookups import broadcast_if_small
from salesloom.scratch import ScratchWorkspace

PAGE_SIZE = 32_768

_GRAY_SHIFTS = (1, 2, 4, 8, 16, 32)
_UPPER_LEVEL_BITS = 4
_PAGE_FANOUT = 4
_PAIR_BATCH_SIZE = 16_384
_PAGE_SCHEMA = (
    "rotation long, page long, all_set long, any_set long, first_block long, last_block long,"
    " members binary"
)


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int,
    workspace: ScratchWorkspace,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return edges (`a`, `b`) with the same connected components as the full near-duplicate graph.

    `fingerprints` must have a single column of distinct longs. Each task returns a spanning forest
    of the pairs it finds, so a dense cluster yields one edge per member rather than one per pair.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("The distance must be from 0 to 63 bits.")
    block_bits = min(32, 64 // (max_distance + 1))
    sorted_fingerprints = _sort_by_gray_code(
        fingerprints, [n * block_bits for n in range(max_distance + 1)]
    )
    pages = workspace.store(
        map_batches(
            sorted_fingerprints,
            partial(_build_pages, block_bits, page_size),
            _PAGE_SCHEMA,
        )
    )
    pairs = _find_candidate_page_pairs(pages, max_distance, workspace)
    for side in ("left", "right"):
        members = pages.select("rotation", "page", "members")
        join_keys = ["rotation", f"{side}_page"]
        pairs = pairs.join(members.toDF(*join_keys, side), join_keys)
    partitioned_pairs = pairs.repartition("rotation", "left_page", "right_page")
    return map_batches(
        partitioned_pairs,
        partial(_find_page_edges, block_bits, max_distance),
        "a long, b long",
    )


def _sort_by_gray_code(fingerprints: DataFrame, rotations: list[int]) -> DataFrame:
    rotated = F.expr(
        "shiftleft(bits, rotation) | shiftrightunsigned(bits, 64 - rotation)"
    )
    rows = (
        fingerprints.toDF("bits")
        .withColumn("rotation", F.explode(F.lit(rotations)))
        .select("rotation", rotated.alias("bits"), rotated.alias("rank"))
    )
    for shift in _GRAY_SHIFTS:
        rows = rows.withColumn(
            "rank", F.expr(f"rank ^ shiftrightunsigned(rank, {shift})")
        )
    sort_keys = "rotation", F.col("rank").bitwiseXOR(F.lit(-(2**63)))
    return (
        rows.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("rotation", "bits")
    )


def _find_candidate_page_pairs(
    pages: DataFrame, max_distance: int, workspace: ScratchWorkspace
) -> DataFrame:
    """Self-join each index from the root down to find the page pairs that may contain an edge."""
    # The window only processes one small row per page.
    page_number = (
        F.row_number().over(Window.partitionBy("rotation").orderBy("page")) - 1
    )
    max_pages = pages.groupBy("rotation").count().agg(F.max("count")).first()[0] or 1
    height = -(-(max_pages - 1).bit_length() // _UPPER_LEVEL_BITS)
    nodes = workspace.store(
        pages.withColumn("number", page_number)
        .withColumn("level", F.explode(F.lit(list(range(height + 1)))))
        .withColumn(
            "number", F.expr(f"shiftright(number, level * {_UPPER_LEVEL_BITS})")
        )
        .groupBy("rotation", "level", "number")
        .agg(
            F.bit_and("all_set").alias("all_set"),
            F.bit_or("any_set").alias("any_set"),
            F.min("first_block").alias("first_block"),
            F.max("last_block").alias("last_block"),
            F.min("page").alias("page"),
        )
    )
    node = F.struct("*")
    parent = F.shiftright("number", _UPPER_LEVEL_BITS).alias("parent")
    roots = nodes.filter(F.col("level") == height)
    pairs = roots.select("rotation", node.alias("left"), node.alias("right"))
    for level in reversed(range(height)):
        children = nodes.filter(F.col("level") == level)
        if level < height - 1:
            pairs = pairs.repartition("rotation", "left.number", "right.number")
        for side in ("left", "right"):
            lookup = broadcast_if_small(
                children.select("rotation", parent, node.alias(side))
            )
            parents = pairs.withColumn("parent", F.col(side)["number"]).drop(side)
            pairs = parents.join(lookup, ["rotation", "parent"])
        pairs = pairs.filter(
            _may_contain_edge(F.col("left"), F.col("right"), max_distance)
        )
    return pairs.selectExpr(
        "rotation", "left.page AS left_page", "right.page AS right_page"
    )


def _may_contain_edge(left: Column, right: Column, max_distance: int) -> Column:
    only_left = left["all_set"].bitwiseAND(F.bitwise_not(right["any_set"]))
    only_right = right["all_set"].bitwiseAND(F.bitwise_not(left["any_set"]))
    return (
        (left["number"] <= right["number"])
        & (left["last_block"] >= right["first_block"])
        & (F.bit_count(only_left.bitwiseOR(only_right)) <= max_distance)
    )


class _Level(NamedTuple):
    """One index level: each node's bitwise AND and OR, and its min and max leading-block rank."""

    all_set: np.ndarray
    any_set: np.ndarray
    first_block: np.ndarray
    last_block: np.ndarray

    @classmethod
    def of_leaves(cls, members: np.ndarray, block_bits: int) -> "_Level":
        blocks = _compute_gray_ranks(members) >> np.uint64(64 - block_bits)
        return cls(members, members, blocks, blocks)

    def parents(self, fanout: int) -> "_Level":
        starts = np.arange(0, len(self.all_set), fanout)
        reducers = np.bitwise_and, np.bitwise_or, np.minimum, np.maximum
        return _Level(
            *(
                reducer.reduceat(values, starts)
                for reducer, values in zip(reducers, self, strict=True)
            )
        )


def _compute_gray_ranks(values: np.ndarray) -> np.ndarray:
    for shift in _GRAY_SHIFTS:
        values = values ^ (values >> np.uint64(shift))
    return values


def _build_pages(block_bits: int, page_size: int, batches: Batches) -> Batches:
    for rotation, rotation_batches in iter_sorted_groups(batches, "rotation"):
        for members in _split_into_pages(rotation_batches, page_size):
            summary = _Level.of_leaves(members, block_bits).parents(page_size)
            # The page id is its first rank with the sign bit flipped, so signed order is Gray order.
            columns = {
                "page": _compute_gray_ranks(members[:1]) ^ np.uint64(2**63),
                **summary._asdict(),
            }
            yield pa.record_batch(
                {
                    "rotation": [rotation],
                    **{name: values.view(np.int64) for name, values in columns.items()},
                    "members": [members.tobytes()],
                }
            )


def _split_into_pages(batches: Batches, page_size: int) -> Iterator[np.ndarray]:
    buffer = np.empty(0, np.uint64)
    for batch in batches:
        buffer = np.concatenate([buffer, batch["bits"].to_numpy().view(np.uint64)])
        while len(buffer) > page_size:
            yield buffer[:page_size]
            buffer = buffer[page_size:]
    yield buffer


def _find_page_edges(block_bits: int, max_distance: int, batches: Batches) -> Batches:
    for pair in (row.as_py() for batch in batches for row in batch.to_struct_array()):
        left, right = (
            np.frombuffer(pair[side], np.uint64) for side in ("left", "right")
        )
        members = (
            left
            if pair["left_page"] == pair["right_page"]
            else np.concatenate([left, right])
        )
        leaves = _Level.of_leaves(members, block_bits)
        roots = np.arange(len(members))
        for a, b in _iter_near_pairs(
            leaves, len(left), len(members) - len(right), max_distance
        ):
            roots = _union_roots(roots, a, b)

        rotation = pair["rotation"]
        unrotated = (
            members >> np.uint64(rotation) | members << np.uint64(-rotation % 64)
        ).view(np.int64)
        non_roots = np.flatnonzero(roots != np.arange(len(members)))
        yield pa.record_batch(
            {"a": unrotated[non_roots], "b": unrotated[roots[non_roots]]}
        )


def _iter_near_pairs(
    leaves: _Level, left_end: int, right_start: int, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of near-duplicate indices `a <= b` with `a < left_end` and `b >= right_start`."""
    levels = [leaves, leaves.parents(_PAGE_FANOUT)]
    while len(levels[-1].all_set) > 1:
        levels.append(levels[-1].parents(_PAGE_FANOUT))

    left_child, right_child = np.divmod(np.arange(_PAGE_FANOUT**2), _PAGE_FANOUT)
    stack = [(len(levels) - 2, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while stack:
        depth, left_parents, right_parents = stack.pop()
        level, span = levels[depth], _PAGE_FANOUT**depth
        a = (left_parents[:, None] * _PAGE_FANOUT + left_child).ravel()
        b = (right_parents[:, None] * _PAGE_FANOUT + right_child).ravel()
        is_valid = (a <= b) & (b < len(level.all_set))
        in_range = is_valid & (a * span < left_end) & ((b + 1) * span > right_start)
        a, b = a[in_range], b[in_range]

        differing_bits = (level.all_set[a] & ~level.any_set[b]) | (
            level.all_set[b] & ~level.any_set[a]
        )
        shares_block = level.last_block[a] >= level.first_block[b]
        is_candidate = shares_block & (np.bitwise_count(differing_bits) <= max_distance)
        a, b = a[is_candidate], b[is_candidate]
        if depth == 0:
            yield a, b
            continue
        for start in range(0, len(a), _PAIR_BATCH_SIZE):
            batch_slice = slice(start, start + _PAIR_BATCH_SIZE)
            stack.append((depth - 1, a[batch_slice], b[batch_slice]))


def _union_roots(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge each `a[i]` with `b[i]` using vectorized union-find, and return every member's root."""
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
