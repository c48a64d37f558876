"""Interleave sources in target proportions using proportionate-fair (Pfair) scheduling.

Each source is shuffled and split into blocks, which are joined to the slots assigned by `pfair`.
Weights are never rounded, so every source stays less than one block from its target at every slot,
regardless of the length of the mix.
"""

import math
from bisect import bisect_left
from collections.abc import Mapping
from statistics import fmean

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesloom.llm import pfair
from salesloom.llm.decisions import beside_decisions
from salesloom.operators.sequences import SequenceColumns, add_sequence_columns
from salesloom.scratch import materialize

DOCS_PER_BLOCK = 4
# Limits the size of the source and weight list, which is sent to every task.
MAX_SOURCES = 100_000

Source = str | None


def compute_tempered_weights(sizes: Mapping[Source, int]) -> dict[Source, int]:
    """Compute target weights that scale with the square root of source size, without upsampling.

    Sources up to the typical size are weighted by their actual size; otherwise the smallest would
    run out and end the whole mix early. The typical size is the block-weighted geometric mean of
    the source sizes, which is robust to a few outlier rows.
    """
    if not sizes:
        return {}
    typical_size = math.exp(
        fmean([math.log(size) for size in sizes.values()], list(sizes.values()))
    )
    return {
        name: min(size, math.ceil(math.sqrt(size * typical_size)))
        for name, size in sizes.items()
    }


def compute_even_quotas(
    sizes: Mapping[Source, int], keep_share: float
) -> dict[Source, int]:
    """Compute per-source block quotas for the most even mix that keeps `keep_share` of all blocks.

    All sources share one cap, and those below it are kept in full, so no upsampling is needed.
    """
    cap = bisect_left(
        range(max(sizes.values(), default=0)),
        keep_share * sum(sizes.values()),
        key=lambda candidate_cap: sum(
            min(size, candidate_cap) for size in sizes.values()
        ),
    )
    return {source: min(size, cap) for source, size in sizes.items()}


def build_schedule(
    docs: DataFrame,
    weights: Mapping[Source, float],
    num_slots: int | None = None,
    block_docs: int = DOCS_PER_BLOCK,
    seed: int = 0,
) -> DataFrame:
    """Assign each document a position in a mix that interleaves sources according to `weights`.

    Returns one row per document: `doc_id`, `source`, the source's normalized `weight`, the `block`
    index within the source, the position within the block (`place`), the block's `release`,
    `deadline` and `slot` (all zero-based), and `selected`, which is true if the block gets one of
    the first `num_slots` slots. Otherwise `release`, `deadline` and `slot` are null. By default the
    mix ends when a source is exhausted; in a longer mix, that source's later slots stay empty.

    Only `doc_id` and `source` are read, and rows are deduplicated on those columns. A null source
    maps to the key `None`. Sources without a positive weight are not selected, and weights for
    sources with no documents are ignored. Deadline ties are broken by source name, ascending.
    A source's last block may be partial.
    """
    if not all(0 <= weight < math.inf for weight in weights.values()):
        raise ValueError("Weights must be finite and not negative.")
    return _assign_positions(
        docs,
        _count_blocks_by_source(docs, block_docs),
        weights,
        num_slots,
        block_docs,
        seed,
    )


def build_tempered_schedule(
    docs: DataFrame, block_docs: int = DOCS_PER_BLOCK, seed: int = 0
) -> DataFrame:
    """Build a schedule from `compute_tempered_weights` that ends when a source is exhausted.

    Only blocks beyond a source's target are excluded, so equally sized sources are kept in full.
    """
    sizes = _count_blocks_by_source(docs, block_docs)
    return _assign_positions(
        docs, sizes, compute_tempered_weights(sizes), None, block_docs, seed
    )


def build_even_schedule(
    docs: DataFrame,
    keep_share: float = 1.0,
    block_docs: int = DOCS_PER_BLOCK,
    seed: int = 0,
) -> DataFrame:
    """Build a fixed-budget schedule that selects exactly the quotas from `compute_even_quotas`."""
    sizes = _count_blocks_by_source(docs, block_docs)
    quotas = compute_even_quotas(sizes, keep_share)
    return _assign_positions(
        docs, sizes, quotas, sum(quotas.values()), block_docs, seed
    )


def apply_schedule(docs: DataFrame, schedule: DataFrame) -> DataFrame:
    """Return the rows of `docs` selected by `schedule`, in schedule order and with all columns."""
    selected = materialize(
        schedule.filter("selected").select(*_key_columns(), "slot", "place")
    )
    return (
        beside_decisions(docs, selected, _key_columns(), "inner")
        .orderBy("slot", "place")
        .select("doc.*")
    )


def _assign_positions(
    docs: DataFrame,
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    num_slots: int | None,
    block_docs: int,
    seed: int,
) -> DataFrame:
    spark = docs.sparkSession
    names = sorted(
        filter(weights.get, sizes), key=lambda source: (source is None, source)
    )
    shares = pfair.SourceShares([weights[name] for name in names])
    source_columns = {
        "name": pa.array(names, pa.string()),
        "source_no": pa.array(range(len(names)), pa.int64()),
        "weight": pa.array(
            [part / shares.total for part in shares.parts], pa.float64()
        ),
        "blocks": pa.array([sizes[name] for name in names], pa.int64()),
    }
    sources = F.broadcast(spark.createDataFrame(pa.table(source_columns)))
    if num_slots is None:
        max_slots = min(
            (shares.deadline(i, sizes[name]) for i, name in enumerate(names)), default=0
        )
        assignments = _truncate_at_first_gap(
            materialize(pfair.assign_slots(spark, shares, max_slots)), sources
        )
    else:
        assignments = pfair.assign_slots(spark, shares, num_slots)
    return (
        _assign_blocks(docs, block_docs, seed)
        .join(sources, F.expr("source <=> name"), "left")
        .join(assignments, ["source_no", "block"], "left")
        .select(
            "doc_id",
            "source",
            "weight",
            "block",
            "place",
            "release",
            "deadline",
            "slot",
        )
        .fillna({"weight": 0.0})
        .withColumn("selected", F.isnotnull("slot"))
    )


def _truncate_at_first_gap(assignments: DataFrame, sources: DataFrame) -> DataFrame:
    """Keep the slot assignments before the first one whose source has no blocks left."""
    gaps = assignments.join(sources, "source_no").filter(
        F.col("block") == F.col("blocks")
    )
    return assignments.filter(F.col("slot") < (gaps.agg(F.min("slot")).first()[0] or 0))


def _assign_blocks(docs: DataFrame, block_docs: int, seed: int) -> DataFrame:
    shuffled = _select_distinct_keys(docs).withColumn(
        "draw", F.xxhash64(F.lit(seed), "doc_id")
    )
    ranked = add_sequence_columns(
        shuffled, ["draw", "doc_id"], SequenceColumns("position"), ["source"]
    )
    return ranked.withColumns(
        {
            "block": F.expr(f"(position - 1) div {block_docs}"),
            "place": (F.col("position") - 1) % block_docs,
        }
    )


def _key_columns() -> dict[str, Column]:
    return {"doc_id": F.col("doc_id"), "source": F.col("source").cast("string")}


def _select_distinct_keys(docs: DataFrame) -> DataFrame:
    return docs.select(
        *(key.alias(name) for name, key in _key_columns().items())
    ).distinct()


def _count_blocks_by_source(docs: DataFrame, block_docs: int) -> dict[Source, int]:
    doc_counts = (
        _select_distinct_keys(docs)
        .groupBy("source")
        .count()
        .orderBy("source")
        .take(MAX_SOURCES + 1)
    )
    if len(doc_counts) > MAX_SOURCES:
        raise ValueError(
            f"A mix takes at most {MAX_SOURCES} sources; group the small ones first."
        )
    return {source: -(-count // block_docs) for source, count in doc_counts}
