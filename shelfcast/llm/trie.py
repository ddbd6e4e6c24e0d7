"""A trie stored in flat arrays to allow vectorized operations over its nodes."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfcast.llm.kernels import prefix_sums, utf8_buffer


class Trie(NamedTuple):
    """A trie with one node per distinct prefix, numbered breadth-first from the root at 0.

    ``parent``, ``depth`` and ``point`` hold each node's parent, depth and last code point.
    ``terminal`` holds the terminal node of each word, in input order.
    """

    parent: np.ndarray
    depth: np.ndarray
    point: np.ndarray
    terminal: np.ndarray

    @classmethod
    def of(cls, words: pa.Array) -> "Trie":
        """Build a trie from distinct, non-empty words, inserting them in sorted order.

        Each word adds nodes after its common prefix with the previous word. A node's parent is
        therefore the most recently added node one level up.
        """
        order = pc.sort_indices(words)
        words = words.take(order)
        code_points = np.frombuffer(
            str(utf8_buffer(words)[0], "utf-8").encode("utf-32-le"), "<u4"
        )
        lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
        starts = prefix_sums(lengths)[:-1]
        positions = np.arange(len(code_points))
        word_ids = np.arange(len(words)).repeat(lengths)
        depth = positions - starts[word_ids] + 1
        prev_length = np.append(0, lengths)[word_ids]
        matches_prev = (depth <= prev_length) & (
            code_points == code_points[positions - prev_length]
        )
        first_mismatch = np.minimum.reduceat(
            np.where(matches_prev, len(code_points), positions), starts
        )

        node_positions = np.flatnonzero(positions >= first_mismatch[word_ids])
        keys = np.sort(depth[node_positions] << 32 | node_positions)
        node_positions = keys & 0xFFFFFFFF
        keys = np.append(0, keys)
        terminal = np.empty(len(words), np.int64)
        word_ends = np.flatnonzero(
            depth[node_positions] == lengths[word_ids[node_positions]]
        )
        terminal[order.to_numpy()[word_ids[node_positions[word_ends]]]] = word_ends + 1
        parent = np.searchsorted(keys, keys - 2**32, "right") - 1
        return cls(
            parent, keys >> 32, np.append(0, code_points[node_positions]), terminal
        )
