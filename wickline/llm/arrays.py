"""NumPy helpers for hashing and ragged arrays, which are stored as flat values plus segment `offsets`."""

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on uint64 in which each output bit depends on every input bit."""
    mixed = values ^ (values >> 30)
    mixed *= MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Return the offsets of consecutive segments with the given sizes."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, dtype=np.int64, out=offsets[1:])
    return offsets


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_positions(offsets: np.ndarray) -> np.ndarray:
    """Return the position of each value within its segment."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Return the sum of each segment, or 0 for an empty segment."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    non_empty = offsets[:-1] < offsets[1:]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def run_offsets(sorted_values: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of equal values."""
    is_boundary = np.ones(len(sorted_values) + 1, bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_boundary[1:-1])
    return np.flatnonzero(is_boundary)


def count_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and their counts."""
    sorted_keys = np.sort(keys)
    offsets = run_offsets(sorted_keys)
    return sorted_keys[offsets[:-1]], np.diff(offsets)


def sum_by_key(keys: np.ndarray, *columns: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the sorted distinct keys and the per-key sums of each integer column."""
    order = np.argsort(keys)
    sorted_keys = keys[order]
    offsets = run_offsets(sorted_keys)
    return sorted_keys[offsets[:-1]], *(
        segment_sums(column[order], offsets) for column in columns
    )


def approx_argsort(keys: np.ndarray) -> np.ndarray:
    """Return indices that sort uint64 keys by their high bits, ignoring the low bits needed to store an index.

    Packing each key's index into those bits allows a plain sort, which is several times faster than `argsort`.
    """
    index_mask = np.uint64((1 << len(keys).bit_length()) - 1)
    packed = keys & ~index_mask
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    packed &= index_mask
    return packed.view(np.int64)


def group_hashes(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order of uint64 keys and the offsets of runs of equal keys. Fast for well-distributed keys."""
    order = approx_argsort(keys)
    sorted_keys = keys[order]
    if (sorted_keys[1:] < sorted_keys[:-1]).any():
        order = order[np.argsort(sorted_keys, kind="stable")]
        sorted_keys = keys[order]
    return order, run_offsets(sorted_keys)


def pack_byte_ngrams(data: np.ndarray, offsets: np.ndarray, width: int) -> np.ndarray:
    """Pack the `width` bytes (at most eight) at each position into an integer, truncating at the segment end."""
    ngrams = _load_uint64_windows(data)[:-1] & LOW_BYTE_MASKS[width]
    for remaining in range(1, width):
        positions = offsets[1:] - remaining
        ngrams[positions[positions >= offsets[:-1]]] &= LOW_BYTE_MASKS[remaining]
    return ngrams


def _load_uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes at each position, including the end position, as a zero-padded uint64."""
    return np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )


def hash_slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each slice of a byte array, reading eight bytes at a time."""
    blocks = _load_uint64_windows(data)
    lengths = ends - starts
    hashes = mix64(
        (blocks[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.view(np.uint64) * GOLDEN_RATIO_64
    )
    long_slices = np.flatnonzero(lengths > 8)
    offsets = sizes_to_offsets((lengths[long_slices] - 1) >> 3)
    slice_ids = long_slices[segment_ids(offsets)]
    block_indices = segment_positions(offsets) + 1
    positions = starts[slice_ids] + 8 * block_indices
    block_hashes = (
        mix64(
            blocks[positions]
            & LOW_BYTE_MASKS[np.minimum(ends[slice_ids] - positions, 8)]
        )
        + block_indices.view(np.uint64) * GOLDEN_RATIO_64
    )
    hashes[long_slices] = mix64(
        hashes[long_slices] + segment_sums(mix64(block_hashes), offsets, np.uint64)
    )
    return hashes


def hash_windows(
    hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a hash of the `width` values at each position, truncated at the segment end, and a full-window mask."""
    remaining = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(hashes))
    windows = hashes.copy()
    for step in range(1, width):
        np.copyto(
            windows[:-step],
            windows[:-step] * GOLDEN_RATIO_64 + hashes[step:],
            where=remaining[:-step] > step,
        )
    return mix64(windows), remaining >= width


class SortedHashTable:
    """A read-only map from well-distributed 64-bit keys to numbers, stored as two arrays sorted by key.

    A directory indexed by the keys' leading bits starts each lookup within one or two probes of its target.
    """

    def __init__(self, keys: np.ndarray, values: np.ndarray, default: float):
        order = np.argsort(keys)
        self.keys = np.append(keys[order], ~np.uint64(0))
        self.values = np.append(values[order], values.dtype.type(default))
        prefix_bits = len(keys).bit_length() + 1
        self._shift = 64 - prefix_bits
        bucket_sizes = np.bincount(
            (keys >> self._shift).view(np.int64), minlength=1 << prefix_bits
        )
        self._directory = sizes_to_offsets(bucket_sizes).astype(np.int32)

    def __len__(self) -> int:
        return len(self.keys) - 1

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        """Return the value for each key, or the default if the key is missing."""
        positions = self._directory[(keys >> self._shift).view(np.int64)].astype(
            np.int64
        )
        pending = np.flatnonzero(self.keys[positions] < keys)
        while len(pending):
            positions[pending] += 1
            pending = pending[self.keys[positions[pending]] < keys[pending]]
        return self.values[np.where(self.keys[positions] == keys, positions, -1)]
