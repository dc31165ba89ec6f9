"""Array helpers for the work inside tasks: hashing, ragged lists and compact encodings."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers, one to one."""
    mixed = values ^ (values >> 30)
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def salt_hashes(hashes: np.ndarray, salts: np.ndarray) -> np.ndarray:
    """Hashes that are equal only where both the hash and its whole-number salt are."""
    return hashes + salts.astype(np.uint64) * GOLDEN_RATIO_64


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the bytes of each span, read eight at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eights = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    sizes = ends - starts
    sums = salt_hashes(
        mix64(eights[starts] & _LOW_BYTE_MASKS.take(sizes, mode="clip")), sizes
    )
    long = np.flatnonzero(sizes > 8)
    counts = (sizes[long] - 1) >> 3
    spans = np.repeat(long, counts)
    places = ranges(1, counts)
    at = starts[spans] + 8 * places
    np.add.at(
        sums,
        spans,
        mix64(
            salt_hashes(
                eights[at] & _LOW_BYTE_MASKS.take(ends[spans] - at, mode="clip"), places
            )
        ),
    )
    return mix64(sums)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of consecutive lists starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_parent_indices(bounds: np.ndarray) -> np.ndarray:
    """For every element of consecutive lists, the number of its list."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """`sizes[i]` numbers counting up from `starts[i]`, for each i in turn."""
    ends = np.cumsum(sizes)
    numbers = np.repeat(starts - ends + sizes, sizes)
    numbers += np.arange(len(numbers))
    return numbers


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Whether each value is the first, or differs from the one before."""
    opens = np.ones(len(values), bool)
    opens[1:] = values[1:] != values[:-1]
    return opens


def distinct_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashes in ascending order, and the place of each hash among them."""
    # Sorting values is several times as fast as sorting places, so the places ride in the low bits.
    low = np.uint64((1 << len(hashes).bit_length()) - 1)
    order = (
        np.sort(hashes & ~low | np.arange(len(hashes), dtype=np.uint64)) & low
    ).view(np.int64)
    ordered = hashes[order]
    if (ordered[1:] < ordered[:-1]).any():
        mended = np.argsort(ordered, kind="stable")
        order, ordered = order[mended], ordered[mended]
    opens = is_run_start(ordered)
    places = np.empty(len(hashes), np.int32)
    places[order] = np.cumsum(opens, dtype=np.int32) - 1
    return ordered[opens], places


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unite the spans that overlap or touch; the result is in order."""
    starts, ends = np.sort(starts), np.sort(ends)
    opens = np.ones(len(starts), bool)
    opens[1:] = starts[1:] > ends[:-1]
    return starts[opens], ends[np.roll(opens, -1)]


def label_components(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of `size` nodes, the smallest node that the links from `left` to `right` connect it to."""
    roots = np.arange(size)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        apart = roots[left] != roots[right]
        left = roots[left[apart]]
        right = roots[right[apart]]
    return roots


def to_list_array(bounds: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """An Arrow column of consecutive lists."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def to_binary_array(bounds: np.ndarray, values: np.ndarray) -> pa.BinaryArray:
    """An Arrow column with the raw bytes of each of consecutive lists."""
    offsets = pa.array(bounds * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(values)]
    )


def from_binary_array(
    column: pa.Array | pa.ChunkedArray, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """The bounds and the values that `as_binaries` was given. A text column gives its UTF-8 bytes."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]].view(dtype)
    return (bounds - bounds[0]) // values.itemsize, values


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """An Arrow column of structs."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def compress_array(values: np.ndarray) -> bytes:
    """Compress numbers. Whole ones are laid out byte plane by byte plane, so small ones cost few bits."""
    if values.dtype.kind == "f":
        return zstandard.compress(values.tobytes(), 1)
    planes = (
        np.ascontiguousarray(values)
        .view(np.uint8)
        .reshape(len(values), values.itemsize)
        .T
    )
    stream = zstandard.ZstdCompressor(1).compressobj(values.nbytes)
    # Each plane ends a block, and so gets a code of its own.
    blocks = [
        stream.compress(plane.tobytes())
        + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    return b"".join([*blocks, stream.flush()])


def decompress_array(packed: bytes, dtype: np.dtype) -> np.ndarray:
    """The numbers that `pack` was given."""
    data = zstandard.decompress(packed)
    dtype = np.dtype(dtype)
    if dtype.kind == "f":
        return np.frombuffer(data, dtype)
    return (
        np.stack(np.frombuffer(data, np.uint8).reshape(dtype.itemsize, -1), axis=1)
        .view(dtype)
        .ravel()
    )
