"""NumPy helpers for hashing and for ragged arrays, stored as a values array and an offsets array."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import numpy.typing as npt
import pyarrow as pa
import pyarrow.compute as pc

# SplitMix64 constants.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = values ^ (values >> 30)
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def window_hashes(hashes: np.ndarray, shifts: Iterable[int]) -> np.ndarray:
    """Return a sliding-window hash per position, combining the values at the relative offsets in `shifts`."""
    windows = np.zeros_like(hashes)
    for shift in shifts:
        shifted = hashes[shift:]
        windows *= GOLDEN_RATIO_64
        windows[: len(shifted)] += shifted
    return mix(windows)


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Sorting is several times faster than the hashing in `np.unique`."""
    sorted_values = np.sort(values)
    return sorted_values[is_run_start(sorted_values)]


def find_duplicates(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values that occur more than once."""
    sorted_values = np.sort(values)
    duplicates = sorted_values[~is_run_start(sorted_values)]
    return duplicates[is_run_start(duplicates)]


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode the values, returning each value's code and the index of one occurrence of each code."""
    encoded = pa.array(values).dictionary_encode()
    codes = encoded.indices.to_numpy()
    unique_indices = np.empty(len(encoded.dictionary), np.int64)
    unique_indices[codes] = np.arange(len(values))
    return codes, unique_indices


def group_minima(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the minimum integer value per group, indexed by zero-based group id."""
    minima = np.full(
        group_ids.max(initial=-1) + 1, np.iinfo(values.dtype).max, values.dtype
    )
    np.minimum.at(minima, group_ids, values)
    return minima


def find(hashes: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the hashes found in the sorted `keys`, and the first matching key index for each."""
    mask = np.uint64((1 << min(len(keys).bit_length() + 4, 26)) - 1)
    prefilter = np.zeros(int(mask) + 1, bool)
    prefilter[keys & mask] = True
    hash_indices = np.flatnonzero(prefilter[hashes & mask])
    key_indices = np.minimum(np.searchsorted(keys, hashes[hash_indices]), len(keys) - 1)
    found = keys[key_indices] == hashes[hash_indices]
    return hash_indices[found], key_indices[found]


def look_up(query_keys: np.ndarray, keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the value for each query key, or zero if the key is missing."""
    return np.append(values, 0)[
        pc.index_in(query_keys, pa.array(keys)).fill_null(-1).to_numpy()
    ]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that contains each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def list_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each list, or zero for an empty list."""
    dtype = np.float64 if values.dtype.kind == "f" else np.int64
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=dtype)
    return sums


def list_counts(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true values in each list."""
    return np.diff(np.searchsorted(np.flatnonzero(flags), offsets))


def span_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of the positions covered by any span. `starts` and `ends` must both be sorted ascending."""
    starts = np.maximum(starts, np.concatenate([[0], ends])[:-1])
    edges = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [size]])
    return np.repeat(np.arange(len(edges) - 1) % 2 == 1, np.diff(edges))


def true_runs(flags: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of the runs of true values, splitting runs at list boundaries."""
    continues_run = np.zeros(len(flags) + 1, bool)
    continues_run[1:-1] = flags[1:] & flags[:-1]
    continues_run[offsets] = False
    return (
        np.flatnonzero(flags & ~continues_run[:-1]),
        np.flatnonzero(flags & ~continues_run[1:]) + 1,
    )


def slice_by_budget(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Split items into consecutive slices that exceed the budget by at most the cost of their last item."""
    starts = np.flatnonzero(is_run_start(lengths_to_offsets(costs)[:-1] // budget))
    return (slice(start, end) for start, end in pairwise([*starts, len(costs)]))


def flat_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of an Arrow string or binary array. Nulls are treated as empty."""
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if values.null_count:
        values = values.fill_null(b"")
    if len(values) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of each list."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values.ravel()),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def struct_lists(offsets: np.ndarray, **fields: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow list-of-structs array from offsets and flat field arrays."""
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), structs)


def null_where(null_mask: npt.ArrayLike, values: pa.Array) -> pa.Array:
    return values.take(pa.array(np.arange(len(values)), mask=np.asarray(null_mask)))
