"""Earliest-deadline-first Pfair scheduling of blocks, computed in parallel chunks of slots.

Block j of a source with weight w is released at slot floor(j / w) and due before slot
ceil((j + 1) / w), and each slot is assigned to the released block with the earliest deadline. After
any number of slots, every source is then less than one block away from its share.

A task can start mid-schedule because the backlog, the number of blocks that are released but not
yet scheduled, depends only on the weights. The blocks pending at the start of a chunk are the
lowest-priority ones for which the backlog had capacity at every slot since their release.
"""

import heapq
import math
from collections.abc import Iterator, Mapping, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesloom.llm.workers import Batches, map_batches

SLOTS_PER_CHUNK = 250_000

_MAX_SLOT = 2**63 - 1
_ASSIGNMENT_COLUMNS = ("source_no", "block", "release", "deadline", "slot")
_ASSIGNMENT_TYPE = pa.struct(dict.fromkeys(_ASSIGNMENT_COLUMNS, pa.int64()))


class SourceShares:
    """Positive source weights as exact ratios, which set each block's release slot and deadline."""

    def __init__(self, weights: Sequence[float]):
        exact_weights = [Fraction(str(weight)) for weight in weights]
        common_denominator = math.lcm(*(weight.denominator for weight in exact_weights))
        self.parts = [int(weight * common_denominator) for weight in exact_weights]
        self.total = sum(self.parts)

    def release(self, source: int, block: int) -> int:
        return block * self.total // self.parts[source]

    def deadline(self, source: int, block: int) -> int:
        return min(-(-(block + 1) * self.total // self.parts[source]), _MAX_SLOT)

    def released_before(self, slot: int) -> list[int]:
        """Return the number of blocks released before `slot` for each source."""
        return [-(-slot * part // self.total) for part in self.parts]


def assign_slots(
    spark: SparkSession,
    shares: SourceShares,
    num_slots: int,
    slots_per_chunk: int = SLOTS_PER_CHUNK,
) -> DataFrame:
    """Return the `source_no` and `block` assigned to each `slot` below `num_slots`, all zero-based.

    Rows also include the block's `release` and `deadline`. Deadline ties are broken by the lower
    source number, and the result is empty if there are no sources. `slots_per_chunk` bounds the
    size of a task and does not affect the result.
    """
    num_chunks = -(-num_slots // slots_per_chunk) if shares.parts else 0
    num_tasks = max(1, num_chunks)

    def compute_backlogs(batches: Batches) -> Batches:
        for chunk in (
            chunk_id for batch in batches for chunk_id in batch["id"].to_pylist()
        ):
            start = chunk * slots_per_chunk
            last_slots = find_last_slot_by_backlog(
                shares, max(0, start - slots_per_chunk), start
            )
            columns = (
                [chunk] * len(last_slots),
                list(last_slots),
                list(last_slots.values()),
            )
            yield pa.record_batch(list(columns), ["stretch", "backlog", "slot"])

    def schedule_chunk(history: pa.Table) -> pa.Table:
        start = history["stretch"][0].as_py() * slots_per_chunk
        last_slots = dict(
            zip(
                history["backlog"].to_pylist(), history["slot"].to_pylist(), strict=True
            )
        )
        chunk_slots = range(start, min(start + slots_per_chunk, num_slots))
        rows = earliest_deadline_first(
            shares, count_scheduled_blocks(shares, start, last_slots), chunk_slots
        )
        return pa.Table.from_struct_array(pa.array(rows, _ASSIGNMENT_TYPE))

    backlogs = map_batches(
        spark.range(num_chunks, numPartitions=num_tasks),
        compute_backlogs,
        "stretch long, backlog long, slot long",
    )
    # Forward-fill the last slot of each backlog size until a later chunk has that size again.
    next_chunk = F.lead("stretch", 1, num_chunks).over(
        Window.partitionBy("backlog").orderBy("stretch")
    )
    return (
        backlogs.withColumn("until", next_chunk)
        .withColumn("stretch", F.explode(F.sequence("stretch", F.col("until") - 1)))
        .repartition(num_tasks, "stretch")
        .groupBy("stretch")
        .applyInArrow(
            schedule_chunk, ", ".join(f"{name} long" for name in _ASSIGNMENT_COLUMNS)
        )
    )


def find_last_slot_by_backlog(
    shares: SourceShares, first: int, last: int
) -> dict[int, int]:
    """Map each backlog size to the last slot in [`first`, `last`] that begins with that backlog."""
    start_counts = shares.released_before(first)
    end_counts = shares.released_before(last)
    release_offsets = [
        shares.release(source, block) - first
        for source, blocks in enumerate(map(range, start_counts, end_counts))
        for block in blocks
    ]
    deltas = (
        np.bincount(np.array(release_offsets, np.int64), minlength=last - first) - 1
    )
    backlogs = np.cumsum(np.append(sum(start_counts) - first, deltas))
    return dict(zip(backlogs.tolist(), range(first, last + 1), strict=True))


def count_scheduled_blocks(
    shares: SourceShares, slot: int, last_slots: Mapping[int, int]
) -> list[int]:
    """Count the blocks scheduled before `slot` for each source.

    `last_slots` is the result of `find_last_slot_by_backlog` over all slots up to `slot`.
    """
    counts = shares.released_before(slot)
    capacity = np.array(list(last_slots))
    last_seen = np.array(list(last_slots.values()))
    latest_deadlines = [
        (shares.deadline(source, n - 1), source) for source, n in enumerate(counts) if n
    ]
    for _, source in sorted(latest_deadlines, reverse=True):
        is_after_release = last_seen > shares.release(source, counts[source] - 1)
        if capacity[is_after_release].all():
            capacity[is_after_release] -= 1
            counts[source] -= 1
    return counts


def earliest_deadline_first(
    shares: SourceShares, scheduled_counts: Sequence[int], slots: range
) -> Iterator[tuple[int, int, int, int, int]]:
    """Yield `assign_slots` rows for consecutive slots, given each source's prior block count."""
    upcoming = sorted(
        (shares.release(source, n), source, n)
        for source, n in enumerate(scheduled_counts)
    )
    released: list[tuple[int, int, int, int]] = []
    for slot in slots:
        while upcoming and upcoming[0][0] <= slot:
            release, source, block = heapq.heappop(upcoming)
            heapq.heappush(
                released, (shares.deadline(source, block), source, block, release)
            )
        deadline, source, block, release = heapq.heappop(released)
        heapq.heappush(upcoming, (shares.release(source, block + 1), source, block + 1))
        yield source, block, release, deadline, slot
