"""BPE merging: repeatedly merge the lowest-ranked adjacent token pair, leftmost first on ties.

Short pre-tokens are merged as a vectorised batch, one merge each per iteration. A long pre-token
would need as many iterations as it has bytes, so it is encoded separately using a heap.
"""

import heapq
from array import array
from collections.abc import Mapping

import numpy as np
import pandas as pd

from shelfcast.llm.kernels import prefix_sums

NO_PAIR = np.iinfo(np.int32).max


class PairTable:
    """Lookup table from each mergeable token pair to the rank of the merged token."""

    def __init__(self, ranks: Mapping[bytes, int]):
        pair_ranks = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pairs = pd.Index(np.fromiter(pair_ranks, np.int64))
        self._ranks = np.array([*pair_ranks.values(), NO_PAIR])
        self._of_byte = np.array([ranks[bytes([value])] for value in range(256)])

    def merge_all(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode concatenated non-empty pre-tokens into token ids and per-pre-token offsets."""
        ids = self._of_byte[data]
        sizes = np.diff(offsets)
        pretokens = np.arange(len(offsets) - 1)
        # Merge rank of each token paired with the next token in the same pre-token.
        ranks = self._rank(ids, np.roll(ids, -1))
        ranks[offsets[1:] - 1] = NO_PAIR
        done_ids = [ids[:0]]
        done_pretokens = [pretokens[:0]]
        while len(pretokens):
            starts = sizes.cumsum() - sizes
            best_pairs = np.minimum.reduceat(ranks << 32 | np.arange(len(ids)), starts)
            can_merge = best_pairs >> 32 < NO_PAIR
            pos = best_pairs[can_merge] & 0xFFFFFFFF
            keep_mask = can_merge.repeat(sizes)
            done_ids.append(ids[~keep_mask])
            done_pretokens.append(pretokens[~can_merge].repeat(sizes[~can_merge]))

            pretokens = pretokens[can_merge]
            starts = starts[can_merge]
            sizes = sizes[can_merge] - 1
            ids[pos], ranks[pos], keep_mask[pos + 1] = ranks[pos], NO_PAIR, False
            with_prev = pos[pos > starts]
            with_next = pos[pos + 1 < starts + sizes]
            ranks[with_prev - 1] = self._rank(ids[with_prev - 1], ids[with_prev])
            ranks[with_next] = self._rank(ids[with_next], ids[with_next + 2])
            ids, ranks = ids[keep_mask], ranks[keep_mask]
        pretoken_indices = np.concatenate(done_pretokens)
        merged = np.concatenate(done_ids)[pretoken_indices.argsort(kind="stable")]
        return merged.astype(np.int32), prefix_sums(np.bincount(pretoken_indices))

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._ranks[self._pairs.get_indexer(left << 32 | right)]


def encode_piece(pretoken: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Encode one pre-token into token ids in near-linear time."""
    size = len(pretoken)
    # Indexed by token start offset: its end offset, the previous token's start, and its merge rank.
    token_ends = array("i", range(1, size + 1))
    prev_starts = array("i", range(-1, size))
    pair_ranks = array("i", [NO_PAIR]) * size
    heap = []

    def push_pair(start: int) -> None:
        middle = token_ends[start]
        rank = (
            ranks.get(pretoken[start : token_ends[middle]], NO_PAIR)
            if middle < size
            else NO_PAIR
        )
        pair_ranks[start] = rank
        if rank != NO_PAIR:
            heapq.heappush(heap, rank << 32 | start)

    for start in range(size):
        push_pair(start)
    while heap:
        rank, start = divmod(heapq.heappop(heap), 2**32)
        if rank == pair_ranks[start]:
            middle = token_ends[start]
            token_ends[start], prev_starts[token_ends[middle]] = (
                token_ends[middle],
                start,
            )
            token_ends[middle], pair_ranks[middle] = 0, NO_PAIR
            push_pair(start)
            if start:
                push_pair(prev_starts[start])
    return [ranks[pretoken[start:end]] for start, end in enumerate(token_ends) if end]
