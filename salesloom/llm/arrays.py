"""NumPy helpers for runs of equal values, ragged ranges and hashing."""

import numpy as np


def find_run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(sorted_values), dtype=bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges `start, ..., start + length - 1` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def tally(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order and their counts."""
    return np.unique(values, return_counts=True)


def argsort_by_group(groups: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the indices that sort rows by group, then approximately by an unsigned 64-bit key.

    The row index is packed into the low bits of each key, since a plain sort is several times
    faster than `argsort`.
    """
    group_bits = np.uint64(int(groups.max(initial=1)).bit_length())
    index_mask = np.uint64(2 ** len(keys).bit_length() - 1)
    packed = (
        groups.astype(np.uint64) << (np.uint64(64) - group_bits) | keys >> group_bits
    )
    packed = packed & ~index_mask | np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    return (packed & index_mask).view(np.int64)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    mixed = values + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    return mixed ^ (mixed >> np.uint64(31))
