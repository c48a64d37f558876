"""Column expressions for edit distance joins: segment keys, candidate filters and verification."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BYTES_PER_CHAR = 4
# Chance matches end within a few characters, and most other matches within 2 ** 7 characters.
_LINEAR_SCAN_CHARS = 4
_NEAR_SEARCH_EXPONENT = 7


def to_code_points(text: Column) -> Column:
    """Convert a non-empty string to an array of integer code points."""
    return F.transform(F.split(text, ""), F.ascii)


def segment_keys(text: Column, length: Column, max_edits: int) -> Column:
    """Return the hashes of a string's `max_edits + 1` segments, followed by its other probe keys.

    By the pigeonhole principle, `max_edits` edits leave one segment of the shorter string intact.
    For each shorter length, the longer string therefore probes the substrings that each segment
    could have shifted to. Segment i only needs to be probed within i positions of its original
    offset, and within `max_edits - i` positions of that offset plus the length difference.
    """
    num_segments = max_edits + 1
    index_specs = [(0, segment, 0) for segment in range(num_segments)]
    probe_specs = [
        (surplus, segment, shift)
        for surplus in range(num_segments)
        for segment in range(num_segments)
        for shift in range(-segment, segment + 1)
        if abs(shift - surplus) <= max_edits - segment
        and (surplus, segment, shift) not in index_specs
    ]

    def hash_segment(surplus: int, segment: int, shift: int) -> Column:
        indexed_length = length.cast("long") - surplus
        start, end = (
            F.floor(indexed_length * boundary / num_segments)
            for boundary in (segment, segment + 1)
        )
        substring = text.substr(
            (start + shift + 1).cast("int"), (end - start).cast("int")
        )
        return F.xxhash64(indexed_length, F.lit(segment), substring)

    return F.array(*(hash_segment(*spec) for spec in index_specs + probe_specs))


@dataclass(frozen=True)
class QGramScheme:
    """Q-gram index and probe keys for strings allowed one edit per `chars_per_edit` characters.

    A string has one more segment than allowed edits, so at least one stays intact. The q-gram size
    is the segment width of strings allowed `least_edits`. A wider segment is indexed under all of
    its consecutive q-grams, so the probe side can use that count as its stride and still hit one.

    Input rows need `line` and `length` columns. The output adds each q-gram's `start` and `key`.
    """

    chars_per_edit: int
    least_edits: int

    def edits(self, length: Column) -> Column:
        return _int_div(length, F.lit(self.chars_per_edit))

    def indexed(self, lines_df: DataFrame) -> DataFrame:
        """Return one row per q-gram in each segment of each line."""
        segment_start = F.col("segment") * F.col("width")
        starts = F.sequence(
            segment_start, segment_start + F.col("width") - self._chars, F.lit(1)
        )
        return self._keyed(
            lines_df.withColumn("width", self._width(F.col("length"))), starts
        )

    def probes(
        self, lines_df: DataFrame, min_length: int, max_length: int
    ) -> DataFrame:
        """Return each line's probe q-grams for equal-length or shorter matches in this range."""
        length = F.col("length")
        width = F.col("width")
        segment = F.col("segment")
        edits = self.edits(length)
        stride = self._stride(width)
        length_bounds = F.greatest(length - edits, F.lit(min_length)), F.least(
            length, F.lit(max_length)
        )
        widths = F.array_distinct(F.array(*map(self._width, length_bounds)))
        in_range_df = lines_df.filter(
            length.between(min_length, max_length + max_length // self.chars_per_edit)
        )
        # Cover every shift that `may_align` allows, except those the previous segment covers.
        max_left_shift = F.least(
            segment, F.col("edits") - segment, self._chars - segment
        )
        min_start = segment * width - max_left_shift
        max_start = F.least(segment * width + segment + width, length) - self._chars
        aligned_start = min_start + F.pmod(-min_start, stride)
        starts = F.when(
            aligned_start <= max_start, F.sequence(aligned_start, max_start, stride)
        )
        return self._keyed(in_range_df.withColumn("width", F.explode(widths)), starts)

    def may_align(
        self,
        length: Column,
        start: Column,
        surplus: Column,
        shift: Column,
        slack: Column | int = 0,
    ) -> Column:
        """Position filter: check whether an indexed q-gram can match at `shift` in a longer string.

        At least one intact segment is preceded by as many edits as segments. The remaining edits
        follow it and must account for the rest of the length difference, `surplus`. In either
        string, the q-gram may also start up to `slack` positions later.
        """
        segment_index = _int_div(start, self._width(length))
        edits = self.edits(length)
        return (
            (surplus <= edits)
            & (F.abs(shift) - slack <= _int_div(start + slack, self._width(length)))
            & (F.abs(surplus - shift) - slack <= edits - segment_index)
        )

    @property
    def _chars(self) -> int:
        return self.least_edits * self.chars_per_edit // (self.least_edits + 1)

    def _width(self, length: Column) -> Column:
        return _int_div(
            self.edits(length) * self.chars_per_edit, self.edits(length) + 1
        )

    def _stride(self, width: Column) -> Column:
        return width - self._chars + 1

    def _keyed(self, lines_df: DataFrame, starts: Column) -> DataFrame:
        """Explode lines by `segment` (0 to `edits`) and `starts`, and hash each q-gram as `key`."""
        first_byte = F.shiftleft("start", 2).bitwiseOR(1)
        qgram = F.col("chars").substr(first_byte, F.lit(_BYTES_PER_CHAR * self._chars))
        return (
            # UTF-32 is fixed-width, so a substring can be located without scanning the line.
            lines_df.withColumn("chars", F.encode("line", "UTF-32"))
            .withColumn("edits", self.edits(F.col("length")))
            .withColumn("segment", F.explode(F.sequence(F.lit(0), "edits")))
            .withColumn("start", F.explode(starts))
            .withColumn("key", F.xxhash64("width", qgram))
        )


def _int_div(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor).cast("int")


def projection_keys(chars: Column, max_edits: int) -> Column:
    """Hash the projection of a string onto each of `2 * max_edits + 1` character classes.

    An edit affects at most two classes, so strings within `max_edits` share at least one key.
    """
    num_classes = 2 * max_edits + 1

    def hash_projection(class_id: int) -> Column:
        return F.xxhash64(
            F.lit(class_id),
            F.filter(chars, lambda char: char % num_classes == class_id),
        )

    return F.array(*map(hash_projection, range(num_classes)))


def bigram_sketch(chars: Column) -> Column:
    """Return a 64-bit parity sketch of a string's hashed bigrams. An edit flips at most 4 bits."""

    def hash_to_bit(char: Column, next_char: Column) -> Column:
        return F.call_function(
            "shiftleft", F.lit(1).cast("long"), F.hash(char, next_char)
        )

    bits = F.zip_with(chars, F.slice(chars, 2, F.size(chars)), hash_to_bit)
    return F.aggregate(
        bits, F.lit(0).cast("long"), lambda sketch, bit: sketch.bitwiseXOR(bit)
    )


def banded_distance(a: Column, b: Column, max_edits: int) -> Column:
    """Return the Levenshtein distance between two arrays, capped at `max_edits + 1`."""
    if not 0 <= max_edits <= 14:
        raise ValueError("The band must fit one integer: allow from 0 to 14 edits.")
    pair = F.struct(a.alias("a"), b.alias("b"))
    for _ in ("front", "back"):
        pair = _let(pair, _strip_common_prefix_and_reverse)
    distance = _let(
        pair,
        lambda trimmed: _bit_parallel_distance(trimmed["a"], trimmed["b"], max_edits),
    )
    distance_cap = F.lit(max_edits + 1)
    return F.when(F.abs(F.size(a) - F.size(b)) > max_edits, distance_cap).otherwise(
        F.least(distance, distance_cap)
    )


def is_within_edit_distance(a: Column, b: Column, edits: Column) -> Column:
    """Check whether the Levenshtein distance between two strings is at most `edits`.

    The number of steps is quadratic in `edits`. Spark's `levenshtein` is quadratic in the string
    length, so it is only used as a fallback for strings that are not valid UTF-8.
    """
    encoded = (F.encode(text, "UTF-32") for text in (a, b))
    is_match = _let_all(
        [*encoded, F.length(b) - F.length(a), edits.cast("int")],
        _ukkonen_within_distance,
    )
    fallback_distance = F.call_function("levenshtein", a, b, edits)
    return F.when(F.is_valid_utf8(a) & F.is_valid_utf8(b), is_match).otherwise(
        fallback_distance >= 0
    )


def _ukkonen_within_distance(
    a: Column, b: Column, surplus: Column, edits: Column
) -> Column:
    """Run Ukkonen's algorithm on UTF-32 strings, extending each diagonal by one edit per step.

    A diagonal is an offset of `b` relative to `a`. The `frontier` holds the first unmatched byte of
    `a` on each diagonal in the band: those reachable with `edits_used` edits from which the
    remaining edits can still cover `surplus`, the length of `b` minus that of `a` in characters.
    """

    def min_diagonal(edits_used: Column) -> Column:
        return F.greatest(-edits_used, surplus - edits + edits_used)

    def has_reached_end(frontier: Column) -> Column:
        return F.array_max(frontier) > F.length(a)

    def advance_frontier(frontier: Column, edits_used: Column) -> Column:
        def apply_edit(index: Column) -> Column:
            replaced_or_deleted = F.greatest(
                F.get(frontier, index), F.get(frontier, index + 1)
            )
            return F.greatest(
                replaced_or_deleted + _BYTES_PER_CHAR, F.get(frontier, index - 1)
            )

        band = min_diagonal(edits_used), F.least(
            edits_used, surplus + edits - edits_used
        )
        starts = F.transform(
            F.sequence(*(bound - min_diagonal(edits_used - 1) for bound in band)),
            apply_edit,
        )
        shifts = F.sequence(
            *(bound * _BYTES_PER_CHAR for bound in band), F.lit(_BYTES_PER_CHAR)
        )
        next_frontier = F.zip_with(
            starts, shifts, lambda start, shift: _find_next_mismatch(a, b, start, shift)
        )
        return F.when(has_reached_end(frontier), frontier).otherwise(next_frontier)

    initial_frontier = F.array(F.lit(1 - _BYTES_PER_CHAR))
    is_match = F.aggregate(
        F.sequence(F.lit(0), edits), initial_frontier, advance_frontier, has_reached_end
    )
    return F.when(F.abs(surplus) <= edits, is_match).otherwise(False)


def _find_next_mismatch(a: Column, b: Column, start: Column, shift: Column) -> Column:
    """Find the first position from byte `start` where `a` ends or differs from `b` at `shift`."""

    def matches_at(position: Column, num_bytes: Column) -> Column:
        return a.substr(position, num_bytes) == b.substr(position + shift, num_bytes)

    def extend_match(position: Column, exponent: Column) -> Column:
        num_bytes = F.call_function("shiftleft", F.lit(_BYTES_PER_CHAR), exponent)
        return F.when(matches_at(position, num_bytes), position + num_bytes).otherwise(
            position
        )

    is_long_match = matches_at(start, F.lit(_BYTES_PER_CHAR << _NEAR_SEARCH_EXPONENT))
    max_exponent = F.when(
        is_long_match, F.log2(F.length(a) / _BYTES_PER_CHAR + 1)
    ).otherwise(_NEAR_SEARCH_EXPONENT - 1)
    match_end = F.aggregate(
        F.sequence(max_exponent.cast("int"), F.lit(0), F.lit(-1)), start, extend_match
    )
    mismatch = F.least(match_end, F.length(a) + 1)
    for char_offset in reversed(range(_LINEAR_SCAN_CHARS)):
        scan_position = start + char_offset * _BYTES_PER_CHAR if char_offset else start
        mismatch = F.when(
            matches_at(start, F.lit((char_offset + 1) * _BYTES_PER_CHAR)), mismatch
        ).otherwise(scan_position)
    return mismatch


def _let_all(values: list[Column], body: Callable[..., Column]) -> Column:
    """Like `_let`, but bind several values."""
    if not values:
        return body()
    return _let(values[0], lambda first: _let_all(values[1:], partial(body, first)))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` only once, however often `body` or its nested lambdas reference it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def _strip_common_prefix_and_reverse(pair: Column) -> Column:
    is_equal = F.zip_with(pair["a"], pair["b"], lambda x, y: x.eqNullSafe(y))
    return _let(
        F.array_position(F.array_append(is_equal, False), False).cast("int"),
        lambda first_mismatch: F.struct(
            *(
                F.reverse(
                    F.slice(pair[field], first_mismatch, F.size(pair[field]))
                ).alias(field)
                for field in "ab"
            )
        ),
    )


def _bit_parallel_distance(a: Column, b: Column, max_edits: int) -> Column:
    """Run Myers' bit-vector algorithm on a diagonal band that moves down one row per column.

    Bit i represents row `column - max_edits + i` of the distance matrix. `up` and `down` mark the
    previous column's positive and negative vertical deltas, and `diagonal_zero` marks zero diagonal
    deltas. The distance is accumulated along the diagonal that ends in the last cell.
    """
    band_width = 2 * max_edits + 1
    band_mask = 2**band_width - 1
    above_matrix_mask = 2**max_edits - 1
    surplus = F.size(a) - F.size(b)

    def build_match_mask(char: Column, column: Column) -> Column:
        comparisons = (
            F.get(a, column + (bit - max_edits)).eqNullSafe(char)
            for bit in range(band_width)
        )
        return sum(
            F.shiftleft(is_equal.cast("int"), bit)
            for bit, is_equal in enumerate(comparisons)
        )

    def bit_or(*masks: Column) -> Column:
        return reduce(lambda left, right: left.bitwiseOR(right), masks)

    def bit_nor(*masks: Column) -> Column:
        return bit_or(*masks).bitwiseXOR(band_mask)

    def make_state(up: Column, down: Column, distance: Column) -> Column:
        return F.struct(up.alias("up"), down.alias("down"), distance.alias("distance"))

    def advance_column(state: Column, match_mask: Column) -> Column:
        up, down = state["up"], state["down"]

        def shift_band(diagonal_zero: Column) -> Column:
            horizontal_pos = bit_or(down, bit_nor(diagonal_zero, up))
            horizontal_neg = diagonal_zero.bitwiseAND(up)
            shifted = F.shiftright(diagonal_zero, 1)
            distance = (
                state["distance"] + 1 - F.getbit(diagonal_zero, surplus + max_edits)
            )
            return make_state(
                bit_or(horizontal_neg, bit_nor(shifted, horizontal_pos)),
                shifted.bitwiseAND(horizontal_pos),
                distance,
            )

        carry_mask = (match_mask.bitwiseAND(up) + up).bitwiseXOR(up)
        return _let(
            bit_or(carry_mask, match_mask, down).bitwiseAND(band_mask), shift_band
        )

    initial_state = make_state(
        F.lit(band_mask - above_matrix_mask), F.lit(above_matrix_mask), F.abs(surplus)
    )
    return F.aggregate(F.transform(b, build_match_mask), initial_state, advance_column)[
        "distance"
    ]
