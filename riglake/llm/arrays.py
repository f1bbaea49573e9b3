"""Small NumPy and Arrow helpers for the code that runs inside tasks."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are worked through in slices of this size, so that the arrays made from them stay in the CPU's cache.
SLICE_BYTES = 1 << 20


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers one to one. The constants are those of SplitMix64."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def iter_text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Consecutive slices of whole texts, of about ``size`` bytes each. There is at least one."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    cuts = np.flatnonzero(np.diff(ends // size)) + 1
    return (
        texts[start:stop] for start, stop in pairwise([0, *cuts.tolist(), len(texts)])
    )


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary array end to end, and the bounds of its values in them."""
    _, offsets, data = (values := values.cast(pa.large_binary())).buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where consecutive groups of the given sizes start, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def counts_to_group_ids(counts: np.ndarray) -> np.ndarray:
    """For each member of consecutive groups of the given sizes, the number of its group."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``arange(start, start + count)`` for each pair, end to end."""
    bounds = counts_to_offsets(counts)
    return np.repeat(starts - bounds[:-1], counts) + np.arange(bounds[-1])


def find_run_boundaries(values: np.ndarray) -> np.ndarray:
    """The bounds of the runs of equal neighbouring values."""
    changes = np.ones(len(values) + 1, bool)
    changes[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(changes)


def distinct_per_group(
    values: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Each group's distinct values in ascending order, and the new sizes of the groups."""
    values = values.copy()
    bounds = counts_to_offsets(counts)
    for start, stop in pairwise(bounds.tolist()):
        values[start:stop].sort()
    first = np.ones(len(values) + 1, bool)
    first[1:-1] = values[1:] != values[:-1]
    first[bounds] = True
    return values[first[:-1]], np.diff(counts_to_offsets(first)[bounds])


def build_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    """One list for each of consecutive groups of the given sizes."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The values of a list array end to end, and the sizes of its lists."""
    return (
        pc.list_flatten(lists).to_numpy(zero_copy_only=False),
        pc.list_value_length(lists).to_numpy(),
    )


class HashIndex:
    """Finds well-mixed 64-bit hashes among sorted ones. A table of their top bits turns most misses away early."""

    def __init__(self, keys: np.ndarray):
        self.keys = keys
        bits = min(max(len(keys).bit_length() + 6, 16), 26)
        self._shift = 64 - bits
        self._occupied = np.zeros(1 << bits, bool)
        self._occupied[(keys >> self._shift).view(np.int64)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The places of the hashes that are keys, and for each its first place among the keys."""
        likely = np.flatnonzero(self._occupied[(hashes >> self._shift).view(np.int64)])
        slots = np.minimum(
            np.searchsorted(self.keys, hashes[likely]), len(self.keys) - 1
        )
        found = self.keys[slots] == hashes[likely]
        return likely[found], slots[found]
