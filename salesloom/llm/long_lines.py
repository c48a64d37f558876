"""Exact edit distance self-join for long lines, with a threshold that grows with line length.

Even a few hashes per segment take more space than the text itself. Lines are therefore partitioned
into length bands and joined one band at a time, so only one band's hashes are on disk at once.
"""

import math
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesloom.llm.components import connected_components, look_up
from salesloom.llm.edit_distance import QGramScheme, is_within_edit_distance
from salesloom.operators.lookups import broadcast_if_small
from salesloom.operators.sets import union_all
from salesloom.scratch import ScratchWorkspace, materialize, short_lived_shuffles
from salesloom.session import shuffle_partitions

MAX_BANDS = 12
MIN_BAND_CHARS = 2**25

# Limits each task's hash table to a few hundred thousand q-grams.
_CHARS_PER_TASK = 2**21
_SAMPLES_PER_TILE = 20
# From this length on, work that is quadratic in line length costs more than an extra pass.
_VERY_LONG_LINE_CHARS = 2_000
_NUM_CHAR_CLASSES = 32


class _LengthBand(NamedTuple):
    shortest: int
    longest: int
    chars: int


def find_long_line_edges(
    lines: DataFrame, distinct_lines: DataFrame, grams: QGramScheme, tile_lines: int
) -> DataFrame:
    """Return node pairs `a`, `b` whose edit distance is within the shorter line's threshold.

    An edge is omitted only if its two lines are already connected through other edges.

    `lines` has the columns `line` and `node` (its identifier) and may contain duplicates.
    `distinct_lines` is a materialized table with each node's `length` and number of `copies`.
    Lines too short for `grams` are ignored.
    """
    spark = lines.sparkSession
    is_long = F.col("length") >= grams.least_edits * grams.chars_per_edit
    lines = lines.withColumn("length", F.length("line"))
    distinct_lines = distinct_lines.filter(is_long)
    if not (bands := _compute_length_bands(distinct_lines)):
        return distinct_lines.select(F.col("node").alias("a"), F.col("node").alias("b"))
    with short_lived_shuffles(spark), ScratchWorkspace(spark) as workspace:
        banded_lines = _materialize_by_band(
            lines.filter(is_long), distinct_lines, bands, workspace
        )
        skewed_keys = workspace.store(
            _find_skewed_keys(banded_lines, grams, tile_lines)
        )
        pairs = union_all(
            workspace.store(
                _find_candidate_pairs(
                    banded_lines, skewed_keys, grams, bands, band_index
                )
            )
            for band_index in range(len(bands))
        )
        return materialize(
            _verify_connecting_edges(pairs, banded_lines, grams, workspace)
        )


def _compute_length_bands(distinct_lines: DataFrame) -> list[_LengthBand]:
    """Return ascending length ranges with roughly equal total character counts."""
    # Log-scale buckets a few percent wide limit the collect to a few hundred rows.
    buckets = distinct_lines.groupBy(F.floor(32 * F.log("length")))
    bucket_stats = sorted(
        buckets.agg(F.min("length"), F.max("length"), F.sum("length")).collect()
    )
    target_chars = max(
        MIN_BAND_CHARS, sum(chars for *_, chars in bucket_stats) / MAX_BANDS
    )
    bands, cumulative_chars = {}, 0
    for _, min_length, max_length, chars in bucket_stats:
        band = bands.get(
            cumulative_chars // target_chars, _LengthBand(min_length, max_length, 0)
        )
        bands[cumulative_chars // target_chars] = _LengthBand(
            band.shortest, max_length, band.chars + chars
        )
        cumulative_chars += chars
    return list(bands.values())


def _materialize_by_band(
    lines: DataFrame,
    distinct_lines: DataFrame,
    bands: list[_LengthBand],
    workspace: ScratchWorkspace,
) -> DataFrame:
    """Deduplicate lines and add a `band` and an `id` that is cheaper to shuffle than `node`."""
    duplicate_nodes = workspace.store(
        distinct_lines.filter(F.col("copies") > 1).select("node", "copies")
    )
    flagged_lines = lines.join(
        broadcast_if_small(duplicate_nodes), "node", "left"
    ).select(
        "node",
        "line",
        "length",
        F.monotonically_increasing_id().alias("id"),
        sum((F.col("length") > band.longest).cast("int") for band in bands).alias(
            "band"
        ),
        F.isnotnull("copies").alias("repeats"),
    )
    stored_lines = workspace.store(flagged_lines, ["band"])
    duplicate_groups = stored_lines.filter("repeats").groupBy(
        "node", "line", "length", "band"
    )
    deduplicated = workspace.store(duplicate_groups.agg(F.min("id").alias("id")))
    return (
        stored_lines.filter(~F.col("repeats")).drop("repeats").unionByName(deduplicated)
    )


def _find_skewed_keys(
    lines: DataFrame, grams: QGramScheme, tile_lines: int
) -> DataFrame:
    """Return the keys in each band that have enough lines to need multiple `tiles`.

    Counts are estimated from a sample, which affects only partitioning, never which pairs join.
    """
    samples_per_tile = min(tile_lines, _SAMPLES_PER_TILE)
    return (
        grams.indexed(lines.sample(samples_per_tile / tile_lines, seed=1))
        .groupBy("band", "key")
        .agg(F.ceil(F.count("*") / samples_per_tile).alias("tiles"))
        .filter(F.col("tiles") > 1)
    )


def _find_candidate_pairs(
    lines: DataFrame,
    skewed_keys: DataFrame,
    grams: QGramScheme,
    bands: list[_LengthBand],
    band_index: int,
) -> DataFrame:
    """Return candidate id pairs with their count of `shared` segments.

    Line `a` is in the given band, and line `b` is at least as long as `a`.
    """
    band = bands[band_index]
    in_band = F.col("band") == band_index
    max_probe_length = band.longest + band.longest // grams.chars_per_edit
    last_band_index = sum(other.shortest <= max_probe_length for other in bands) - 1
    probe_lines = lines.filter(F.col("band").between(band_index, last_band_index))
    columns = "key", "id", "length", "start"
    indexed = grams.indexed(lines.filter(in_band)).select(*columns)
    probes = grams.probes(probe_lines, band.shortest, band.longest).select(*columns)
    if not (skewed_keys := skewed_keys.filter(in_band).drop("band")).isEmpty():
        indexed = _salt_skewed_keys(indexed, skewed_keys, row="own", column="other")
        probes = _salt_skewed_keys(probes, skewed_keys, row="other", column="own")

    parallelism = lines.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, math.ceil(band.chars / _CHARS_PER_TASK))
    indexed, probes = (
        df.repartition(num_partitions, "key") for df in (indexed, probes)
    )
    slack = 0
    if band.longest >= _VERY_LONG_LINE_CHARS:
        indexed, probes = _collapse_repeated_grams(indexed), _collapse_repeated_grams(
            probes
        )
        slack = F.greatest("a.slack", "b.slack")
    length_diff, shift = (
        F.col(f"b.{name}") - F.col(f"a.{name}") for name in ("length", "start")
    )
    is_ordered = (length_diff > 0) | (length_diff == 0) & (
        F.col("b.id") > F.col("a.id")
    )
    may_align = grams.may_align(
        F.col("a.length"), F.col("a.start"), length_diff, shift, slack
    )
    return (
        probes.alias("b")
        .join(indexed.alias("a").hint("shuffle_hash"), "key")
        .filter(is_ordered & may_align)
        .groupBy(F.col("a.id").alias("a"), F.col("b.id").alias("b"))
        .agg(F.count("*").alias("shared"))
    )


def _collapse_repeated_grams(entries: DataFrame) -> DataFrame:
    """Collapse a line's repeated q-grams to the first `start` and the offset to the last (`slack`).

    Otherwise, two lines that repeat the same word would join on every pair of its positions.
    """
    min_start = F.min("start")
    max_start = F.max("start")
    return entries.groupBy("key", "id", "length").agg(
        min_start.alias("start"), (max_start - min_start).alias("slack")
    )


def _salt_skewed_keys(
    entries: DataFrame, skewed_keys: DataFrame, row: str, column: str
) -> DataFrame:
    """Salt each skewed key by tile and replicate its entries to every tile they belong to."""
    return (
        entries.join(broadcast_if_small(skewed_keys), "key", "left")
        .withColumn("own", F.pmod(F.xxhash64("id"), "tiles"))
        .withColumn("other", F.explode_outer(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .withColumn("key", F.xxhash64("key", row, column))
        .select(*entries.columns)
    )


def _verify_connecting_edges(
    pairs: DataFrame, lines: DataFrame, grams: QGramScheme, workspace: ScratchWorkspace
) -> DataFrame:
    """Verify two candidate pairs per line, then all remaining pairs that are not yet connected.

    Near-duplicates of a line are all candidates for each other. Each line's pair with the most
    shared segments forms many small components, and a second pair chosen by hash merges them.
    """
    ranks = F.col("shared"), F.xxhash64("id", "a", "b")
    top_pair_exprs = (F.max(F.struct(rank.alias("rank"), "a", "b")) for rank in ranks)
    top_pairs = workspace.store(
        pairs.withColumn("id", F.explode(F.array("a", "b")))
        .groupBy("id")
        .agg(F.array(*top_pair_exprs).alias("pairs"))
    )
    candidate_ids = broadcast_if_small(top_pairs.select("id"))
    candidate_lines = workspace.store(
        lines.join(candidate_ids, "id", "left_semi").select("id", "node", "line")
    )
    histograms = workspace.store(_compute_char_histograms(candidate_lines))
    initial_pairs = top_pairs.select(F.inline("pairs"))
    initial_candidates = _filter_by_histogram_distance(initial_pairs, histograms, grams)
    initial_edges = workspace.store(
        _verified(initial_candidates, candidate_lines, grams)
    )
    components = connected_components(initial_edges, workspace)
    for side in ("a", "b"):
        pairs = look_up(pairs, components.toDF(side, f"{side}_component"), side, "left")
    unconnected_pairs = pairs.filter(
        F.coalesce("a_component", "a") != F.coalesce("b_component", "b")
    )
    remaining_pairs = unconnected_pairs.join(initial_pairs, ["a", "b"], "left_anti")
    remaining_candidates = workspace.store(
        _filter_by_histogram_distance(remaining_pairs, histograms, grams)
    )
    remaining_edges = _verified(remaining_candidates, candidate_lines, grams)
    return (
        initial_edges.union(remaining_edges).select("a_node", "b_node").toDF("a", "b")
    )


def _compute_char_histograms(lines: DataFrame) -> DataFrame:
    """Count the characters per class in each very long, valid UTF-8 line, keyed by `id`."""
    char_class, count = F.col("kind"), F.col("count")
    counts = (
        F.sum(F.when(char_class == i, count).otherwise(0))
        for i in range(_NUM_CHAR_CLASSES)
    )
    return (
        lines.filter(
            (F.length("line") >= _VERY_LONG_LINE_CHARS) & F.is_valid_utf8("line")
        )
        .select("id", F.explode(F.split("line", "")).alias("char"))
        .groupBy("id", (F.ascii("char") % _NUM_CHAR_CLASSES).alias("kind"))
        .count()
        .groupBy("id")
        .agg(F.array(*counts).alias("tally"))
    )


def _filter_by_histogram_distance(
    pairs: DataFrame, histograms: DataFrame, grams: QGramScheme
) -> DataFrame:
    """Drop pairs `a`, `b` whose character histogram distance exceeds the edit threshold.

    Each excess character in `b` needs its own edit, which gives a lower bound on the edit distance.
    """
    for side in ("a", "b"):
        pairs = look_up(pairs, histograms.toDF(side, f"{side}_tally"), side, "left")
    a_counts, b_counts = (
        [F.col(f"{side}_tally")[i] for i in range(_NUM_CHAR_CLASSES)] for side in "ab"
    )
    min_edits = sum(
        F.greatest(b - a, F.lit(0)) for a, b in zip(a_counts, b_counts, strict=True)
    )
    missing_histogram = F.isnull("a_tally") | F.isnull("b_tally")
    return pairs.filter(
        missing_histogram | (min_edits <= grams.edits(sum(a_counts)))
    ).select("a", "b")


def _verified(pairs: DataFrame, lines: DataFrame, grams: QGramScheme) -> DataFrame:
    # Pairs are small but expensive to verify, so size-based partitioning would use too few tasks.
    num_partitions = shuffle_partitions(pairs.sparkSession)
    pairs = pairs.select("a", "b").repartition(num_partitions, "a", "b").distinct()
    for side in ("a", "b"):
        pairs = look_up(pairs, lines.toDF(side, f"{side}_node", f"{side}_line"), side)
    max_edits = grams.edits(F.length("a_line"))
    is_match = is_within_edit_distance(F.col("a_line"), F.col("b_line"), max_edits)
    return pairs.filter(is_match).select("a", "b", "a_node", "b_node")
