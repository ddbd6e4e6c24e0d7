"""Compress and downcast a block's arrays, which every pass copies from the cache to a worker."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

FAST_CODEC = "lz4"
# Below this ratio, decompressing an array is slower than copying it uncompressed.
MIN_COMPRESSION_RATIO = 4
PROBE_ROWS = 16_000


@dataclass(frozen=True)
class PackedArray:
    """Pickle wrapper that compresses a 1-D array when worthwhile and unpickles as a plain array."""

    array: np.ndarray

    def __reduce__(self) -> tuple:
        array = np.ascontiguousarray(self.array)
        sample = array[:PROBE_ROWS]
        if MIN_COMPRESSION_RATIO * len(pa.compress(sample, FAST_CODEC)) > sample.nbytes:
            return np.asarray, (array,)
        return _unpack, (
            pa.compress(array, FAST_CODEC, asbytes=True),
            array.nbytes,
            array.dtype,
        )


def narrowed(label: np.ndarray) -> np.ndarray:
    """Downcast labels to uint8 or uint16 if that is lossless; otherwise return them unchanged."""
    if (
        0 <= label.min()
        and label.max() < 2**16
        and np.array_equal(label, np.floor(label))
    ):
        return label.astype(np.min_scalar_type(int(label.max())))
    return label


def _unpack(content: bytes, n_bytes: int, kind: np.dtype) -> np.ndarray:
    return np.frombuffer(
        pa.decompress(content, n_bytes, FAST_CODEC, asbytes=True), kind
    )
