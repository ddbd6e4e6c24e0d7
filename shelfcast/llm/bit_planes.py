"""Bit-sliced Hamming distance comparisons, with 64 fingerprints per machine word."""

import numpy as np

LANES = 64
ALL_LANES_MASK = np.uint64(2**LANES - 1)
LANE_PREFIX_MASKS = np.array([2**n - 1 for n in range(LANES + 1)], np.uint64)


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints so that row ``p`` holds bit ``p`` of each, in blocks of 64."""
    padded = np.pad(fingerprints.astype("<u8"), (0, -len(fingerprints) % LANES))
    return np.ascontiguousarray(
        np.packbits(_bits(padded).T, axis=1, bitorder="little")
    ).view("<u8")


def find_close_pairs(
    fingerprints: np.ndarray, ends: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs ``i < j < ends[i]`` whose fingerprints differ in at most ``radius`` bits.

    Each probe is compared with a block of 64 candidates at once. Distances are held in bit-sliced
    counters, one word per binary digit, initialised to overflow as soon as the radius is exceeded.
    Each step adds two planes with a carry-save adder, and a block is pruned once all its counters
    have overflowed.
    """
    planes = to_bit_planes(fingerprints)
    probe, block, active = _blocks_to_compare(ends)
    width = max(radius.bit_length(), 1)
    bias = 2**width - 1 - radius
    digits = [
        np.full(len(probe), ALL_LANES_MASK * np.uint64(bias >> k & 1))
        for k in range(width)
    ]
    for bit in range(0, LANES, 2):
        probe_hashes = fingerprints[probe]
        a, b = (
            planes[p][block] ^ ALL_LANES_MASK * (probe_hashes >> np.uint64(p) & 1)
            for p in (bit, bit + 1)
        )
        half_sum = a ^ b
        digits[0], carry = digits[0] ^ half_sum, (a & b) | (digits[0] & half_sum)
        for k in range(1, width):
            digits[k], carry = digits[k] ^ carry, digits[k] & carry
        active &= ~carry
        if not active.all():
            active_idx = np.flatnonzero(active)
            probe, block, active, *digits = (
                arr[active_idx] for arr in (probe, block, active, *digits)
            )
    match_idx, lane = np.nonzero(_bits(active))
    return probe[match_idx], block[match_idx] * LANES + lane


def _blocks_to_compare(ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each (probe, block) pair to compare, with a bitmask of the block's candidate lanes."""
    rows = np.arange(len(ends))
    first_block = (rows + 1) // LANES
    n_blocks = np.where(ends > rows + 1, (ends - 1) // LANES - first_block + 1, 0)
    probe = np.repeat(rows, n_blocks)
    block = np.arange(len(probe)) + np.repeat(
        first_block + n_blocks - n_blocks.cumsum(), n_blocks
    )
    low, high = (
        np.clip(bound - block * LANES, 0, LANES) for bound in (probe + 1, ends[probe])
    )
    return probe, block, LANE_PREFIX_MASKS[high] & ~LANE_PREFIX_MASKS[low]


def _bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, LANES
    )
