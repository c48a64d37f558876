"""Remove exact and near-duplicate lines across a corpus.

Exact duplicates are collapsed first. The distinct lines are then self-joined on edit distance: each
is indexed by its length and segments, and probes that index with its substrings. Only lines that
collide with another in the index are read again for filtering and verification. The implementation
uses only DataFrame functions, and the large shuffles carry hashes rather than text.

The edit distance threshold grows with line length. Short lines have a fixed threshold and probe
only a few positions; long lines use a separate join, implemented in `long_lines`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesloom.llm.components import find_group_representatives, look_up
from salesloom.llm.documents import select_id_and_text, text_key
from salesloom.llm.edit_distance import (
    QGramScheme,
    banded_distance,
    bigram_sketch,
    to_code_points,
    projection_keys,
    segment_keys,
)
from salesloom.llm.long_lines import find_long_line_edges
from salesloom.operators.lookups import broadcast_if_small
from salesloom.scratch import ScratchWorkspace, materialize, short_lived_shuffles

SHORT_LINE_EDITS = 2
# Cap edits by length; otherwise any two very short lines would match within two edits.
CHARS_PER_EDIT = 10
# Long lines match if they are at least 95% similar.
LONG_CHARS_PER_EDIT = 20
TILE_LINES = 1_000

_TRIM_CHARS = " \t\r"
_AFFIX_PREDICATES = (F.startswith, F.endswith)


def deduplicate_lines(
    docs: DataFrame,
    short_line_edits: int = SHORT_LINE_EDITS,
    chars_per_edit: int = CHARS_PER_EDIT,
    tile_lines: int = TILE_LINES,
    long_chars_per_edit: int = LONG_CHARS_PER_EDIT,
) -> DataFrame:
    """Keep only the first line of each near-duplicate cluster, by `doc_id` and line number.

    Text is split on line feeds, and lines are compared after trimming spaces, tabs and carriage
    returns. Two lines match if their edit distance is within a threshold: `short_line_edits` or one
    edit per `long_chars_per_edit` characters of the shorter line, whichever is greater, capped at
    one edit per `chars_per_edit`. Clusters are the connected components of the match graph.

    Returns one row per input row: `doc_id`, the remaining `text`, `n_lines` (before deduplication),
    `n_removed`, and `removed`, which lists each removed `line_no` (zero-based) with the `keep_id`
    and `keep_line_no` of the retained line. Blank lines are always kept, and null text becomes one
    blank line. Null ids sort last, and duplicate input rows produce identical output rows.
    """
    texts = select_id_and_text(docs).withColumn(
        "doc", F.struct(F.isnull("doc_id").alias("lacks_id"), "doc_id", text_key())
    )
    lines = _lines(texts)
    grams = QGramScheme(
        max(chars_per_edit, long_chars_per_edit), least_edits=short_line_edits + 1
    )
    min_long_length = grams.least_edits * grams.chars_per_edit
    is_short = F.length("line").between(
        chars_per_edit, min_long_length + short_line_edits - 1
    )
    with short_lived_shuffles(docs.sparkSession), ScratchWorkspace(
        docs.sparkSession
    ) as workspace:
        distinct_lines = workspace.store(
            _get_distinct_lines(lines, is_short, short_line_edits)
        )
        edges = find_long_line_edges(lines, distinct_lines, grams, tile_lines)
        short_lines = lines.filter(is_short)
        candidate_lines = workspace.store(
            _find_candidate_lines(
                short_lines, distinct_lines, short_line_edits, workspace
            )
        )
        pairs = workspace.store(
            _find_candidate_pairs(
                candidate_lines, short_line_edits, tile_lines, workspace
            )
        )
        edges = edges.union(
            _verified(pairs, candidate_lines, short_line_edits, chars_per_edit)
        )
        removed_by_doc = materialize(
            _collect_removed_lines(
                lines, find_group_representatives(distinct_lines, edges, workspace)
            )
        )

    removed = F.coalesce("removed", F.array())
    kept_indices = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), removed["line_no"]
    )
    return (
        texts.join(broadcast_if_small(removed_by_doc), "doc", "left")
        .withColumn("lines", F.split("text", "\n"))
        .select(
            "doc_id",
            F.array_join(
                F.transform(kept_indices, lambda i: F.get("lines", i)), "\n"
            ).alias("text"),
            F.size("lines").alias("n_lines"),
            F.size(removed).alias("n_removed"),
            removed.alias("removed"),
        )
    )


def _lines(texts: DataFrame) -> DataFrame:
    """Return one row per non-blank line, with its position (`place`) and MD5 digest (`node`)."""
    raw = F.col("raw")
    # Trimming scans the whole line, so skip it when neither end has whitespace.
    needs_trim = F.greatest(
        *(
            predicate(raw, F.lit(char))
            for char in _TRIM_CHARS
            for predicate in _AFFIX_PREDICATES
        )
    )
    line = F.when(needs_trim, F.btrim(raw, F.lit(_TRIM_CHARS))).otherwise(raw)
    return (
        texts.select("doc", F.posexplode(F.split("text", "\n")).alias("line_no", "raw"))
        .select(F.struct("doc", "line_no").alias("place"), line.alias("line"))
        .filter(F.col("line") != "")
        .withColumn("node", F.unhex(F.md5("line")))
    )


def _get_distinct_lines(
    lines: DataFrame, is_short: Column, max_edits: int
) -> DataFrame:
    """Return distinct lines, with segment `keys` for those that are or could match a short line."""
    keys = F.when(
        F.col("is_short"), segment_keys(F.col("line"), F.col("length"), max_edits)
    )
    return (
        lines.withColumns({"length": F.length("line"), "is_short": is_short})
        .select("node", "length", "place", keys.alias("keys"))
        .groupBy("node", "length", "keys")
        .agg(F.min("place").alias("first"), F.count("*").alias("copies"))
    )


def _find_candidate_lines(
    lines: DataFrame,
    distinct_lines: DataFrame,
    max_edits: int,
    workspace: ScratchWorkspace,
) -> DataFrame:
    """Return the distinct lines that collide in the segment index, with their shared keys."""
    entries = distinct_lines.select(
        "first", F.posexplode("keys").alias("number", "key")
    ).select("first", "key", (F.col("number") <= max_edits).alias("is_indexed"))
    shared_entries = workspace.store(
        _filter_shared_keys(entries, workspace)
        .groupBy(F.col("first").alias("place"))
        .agg(F.collect_set(F.struct("key", "is_indexed")).alias("entries"))
    )
    chars = F.col("chars")
    return (
        lines.join(broadcast_if_small(shared_entries), "place")
        .dropDuplicates(["node"])
        .withColumn("chars", to_code_points(F.col("line")))
        .select(
            "node",
            "line",
            "entries",
            F.size(chars).alias("length"),
            bigram_sketch(chars).alias("sketch"),
            projection_keys(chars, max_edits).alias("projections"),
        )
    )


def _filter_shared_keys(entries: DataFrame, workspace: ScratchWorkspace) -> DataFrame:
    """Keep the entries whose `key` is indexed and occurs more than once."""
    shared_keys = workspace.store(
        entries.select("key", "is_indexed")
        # Nearly all keys are unique, so partial aggregation before the shuffle would only spill.
        .repartition("key")
        .groupBy("key")
        .agg(((F.count("*") > 1) & F.bool_or("is_indexed")).alias("is_shared"))
        .filter("is_shared")
        .select("key")
    )
    return entries.join(broadcast_if_small(shared_keys), "key", "left_semi")


def _find_candidate_pairs(
    candidate_lines: DataFrame,
    max_edits: int,
    tile_lines: int,
    workspace: ScratchWorkspace,
) -> DataFrame:
    """Return pairs of an indexed line `a` and a probe line `b` that pass all lossless filters.

    Boilerplate gives many dissimilar lines the same segment key, so the lines of each segment are
    further bucketed by their projection keys.
    """
    entries = (
        candidate_lines.select("*", F.inline("entries"))
        .withColumn("projection", F.explode("projections"))
        .select(
            F.xxhash64("key", "projection").alias("bucket"),
            "is_indexed",
            F.struct("length", "node", "sketch").alias("member"),
        )
    )
    hamming_distance = F.bit_count(F.col("a.sketch").bitwiseXOR(F.col("b.sketch")))
    return _self_join_in_tiles(
        entries, hamming_distance <= 4 * max_edits, tile_lines, workspace
    )


def _self_join_in_tiles(
    entries: DataFrame, condition: Column, tile_lines: int, workspace: ScratchWorkspace
) -> DataFrame:
    """Self-join each bucket in bounded tiles and return node pairs `a`, `b` meeting `condition`."""
    num_tiles = F.ceil(F.count("*") / tile_lines).alias("tiles")
    skewed_buckets = workspace.store(
        entries.groupBy("bucket").agg(num_tiles).filter(F.col("tiles") > 1)
    )
    entries = look_up(entries, skewed_buckets, "bucket", "left").fillna(1, "tiles")
    salt = F.pmod(F.xxhash64("member.node"), "tiles")
    all_salts = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))

    join_keys = ["bucket", "row", "column"]
    indexed = entries.filter("is_indexed").select("bucket", salt, all_salts, "member")
    probes = entries.select("bucket", all_salts, salt, "member")
    return (
        indexed.toDF(*join_keys, "a")
        .join(probes.toDF(*join_keys, "b"), join_keys)
        .filter(condition & (F.col("a") < F.col("b")))
        .select(F.col("a.node").alias("a"), F.col("b.node").alias("b"))
        .distinct()
    )


def _join_lines(pairs: DataFrame, lines: DataFrame) -> DataFrame:
    for side in ("a", "b"):
        pairs = look_up(
            pairs, lines.select("node", "line").toDF(side, f"{side}_line"), side
        )
    return pairs


def _verified(
    pairs: DataFrame, candidate_lines: DataFrame, max_edits: int, chars_per_edit: int
) -> DataFrame:
    shorter, longer = F.col("a_line"), F.col("b_line")
    threshold = F.least(F.lit(max_edits), F.floor(F.length(shorter) / chars_per_edit))
    distance = banded_distance(
        to_code_points(shorter), to_code_points(longer), max_edits
    )
    return (
        _join_lines(pairs, candidate_lines)
        .filter(distance <= threshold)
        .select("a", "b")
    )


def _collect_removed_lines(lines: DataFrame, representatives: DataFrame) -> DataFrame:
    """Collect the removed lines of each affected document into a sorted array."""
    return (
        look_up(lines.select("node", "place"), representatives, "node")
        .filter(F.col("place") != F.col("leader"))
        .groupBy("place.doc")
        .agg(F.sort_array(F.collect_set(_removed_line_struct())).alias("removed"))
    )


def _removed_line_struct() -> Column:
    return F.struct(
        "place.line_no",
        F.col("leader.doc.doc_id").alias("keep_id"),
        F.col("leader.line_no").alias("keep_line_no"),
    )
