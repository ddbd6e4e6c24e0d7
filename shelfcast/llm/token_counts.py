"""Token counts for the best unigram segmentation, computed without materializing the tokens.

Texts are split into pre-tokens at spaces. The best segmentation of a prefix depends only on that
prefix, so distinct pre-tokens are stored in a trie whose nodes hold the Viterbi score and token
count. Shared prefixes are computed once, and a word's count is read from its terminal node.
"""

import os
from collections.abc import Mapping, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.values import as_column, total
from shelfcast.llm.kernels import (
    apply_kernel,
    prefix_sums,
    slice_buffer,
    utf8_buffer,
    whole_text,
)
from shelfcast.llm.trie import Trie

DEFAULT_FILE = "piece_bpe_32k.model"
SPACE_MARK = "▁"
# Out-of-vocabulary characters score this far below the rarest piece and use one token per byte.
UNKNOWN_PENALTY = 10.0
# Scores are fixed-point multiples of 2^-20, so sums and tie comparisons are exact.
SCORE_UNIT = 2**20
NO_SCORE = -(2**62)
# Score and token count of the empty prefix.
AT_ROOT = np.zeros((2, 1), np.int64)
# Trie levels are vectorized up to this depth. Deeper levels have too few nodes to benefit.
WIDE_LEVELS = 64
# Approximate number of characters per trie. Each needs about 300 bytes of working memory.
TRIE_CHARACTERS = 2**18
# The lowest code points that need one, two, three and four bytes in UTF-8.
UTF8_STEPS = (0, 0x80, 0x800, 0x10000)
CODE_POINT_BITS = 21


def load_pieces(path: str | None = None) -> dict[str, float]:
    """Load the pieces of a SentencePiece model with their log probabilities.

    Unigram models store log probabilities. BPE models, like the default one in ``TOKENIZER_DIR``,
    store only ranks. These are converted using Zipf's law, so BPE token counts are estimates.
    """
    model_path = path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
    model = sentencepiece.SentencePieceProcessor(model_file=str(model_path))
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    ids = [
        i
        for i in range(model.vocab_size())
        if not any(check(i) for check in special_checks)
    ]
    scores = model.get_score(ids)
    if all(score.is_integer() for score in scores):
        zipf_weights = 1 / np.arange(1, len(ids) + 1)
        scores = np.log(zipf_weights / zipf_weights.sum()).tolist()
    return dict(zip(model.id_to_piece(ids), scores))


class UnigramCounter:
    """Token counter that uses a trie of reversed pieces to find all pieces that end a prefix."""

    def __init__(self, pieces: Mapping[str, float]):
        scores = {
            p.replace(SPACE_MARK, " "): round(s * SCORE_UNIT)
            for p, s in pieces.items()
            if p
        }
        if invalid_pieces := [piece for piece in scores if " " in piece.lstrip(" ")]:
            raise ValueError(f"the piece {invalid_pieces[0]!r} spans two pre-tokens")
        reversed_trie = Trie.of(
            pa.array([piece[::-1] for piece in scores], pa.string())
        )
        self._endings = pd.Index(
            reversed_trie.parent << CODE_POINT_BITS | reversed_trie.point
        )
        self._scores = np.full(len(reversed_trie.parent), NO_SCORE)
        self._scores[reversed_trie.terminal] = list(scores.values())
        self._longest = max(map(len, scores), default=1)
        self._unknown = min(scores.values(), default=0) - round(
            UNKNOWN_PENALTY * SCORE_UNIT
        )

    def count(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's token count, pre-token count and log probability."""
        words, offsets = _pretokenize(texts)
        score, n_tokens = (
            np.diff(prefix_sums(values[words.indices.to_numpy()])[offsets])
            for values in self._solve(words.dictionary.cast(pa.large_string()))
        )
        return n_tokens, np.diff(offsets), score / SCORE_UNIT

    def _solve(self, words: pa.Array) -> np.ndarray:
        """Compute scores and token counts of distinct words, batched into tries in sorted order."""
        results = np.empty((2, len(words)), np.int64)
        lengths = pc.utf8_length(words).to_numpy()
        order = pc.sort_indices(words).to_numpy()
        short_indices = order[lengths[order] <= TRIE_CHARACTERS]
        batch_ids = lengths[short_indices].cumsum() // TRIE_CHARACTERS
        for batch in np.split(short_indices, np.flatnonzero(np.diff(batch_ids)) + 1):
            trie = Trie.of(words.take(batch))
            results[:, batch] = _viterbi_forward(trie, self._lattice(trie), AT_ROOT)[
                :, trie.terminal
            ]
        for index in np.flatnonzero(lengths > TRIE_CHARACTERS):
            results[:, index] = self._solve_long(words[index].as_py())
        return results

    def _solve_long(self, word: str) -> np.ndarray:
        """Process a long word in chunks, keeping state only for prefixes a piece can extend."""
        state = AT_ROOT
        for start in range(0, len(word), TRIE_CHARACTERS):
            overlap = state.shape[1] - 1
            trie = Trie.of(pa.array([word[start - overlap : start + TRIE_CHARACTERS]]))
            state = _viterbi_forward(trie, self._lattice(trie), state)[
                :, -self._longest :
            ]
        return state[:, -1]

    def _lattice(self, trie: Trie) -> list[np.ndarray]:
        """Build an edge for each matching piece: end node, start node, score and token count."""
        ends = starts = np.arange(1, len(trie.parent))
        state = np.zeros_like(ends)
        edge_batches = []
        in_vocab = np.zeros(len(trie.parent), bool)
        while len(ends):
            state = self._endings.get_indexer(
                state << CODE_POINT_BITS | trie.point[starts]
            )
            matched = np.flatnonzero(state >= 0)
            ends = ends[matched]
            starts = trie.parent[starts[matched]]
            state = state[matched]
            terminal = np.flatnonzero(self._scores[state] != NO_SCORE)
            if not edge_batches:
                in_vocab[ends[terminal]] = True
            scores = self._scores[state[terminal]]
            edge_batches.append(
                (ends[terminal], starts[terminal], scores, np.ones_like(scores))
            )
            non_root = np.flatnonzero(starts)
            ends = ends[non_root]
            starts = starts[non_root]
            state = state[non_root]

        oov_nodes = np.flatnonzero(~in_vocab)[1:]
        n_bytes = np.searchsorted(UTF8_STEPS, trie.point[oov_nodes], "right")
        edge_batches.append(
            (
                oov_nodes,
                trie.parent[oov_nodes],
                np.full_like(oov_nodes, self._unknown),
                n_bytes,
            )
        )
        edges = list(map(np.concatenate, zip(*edge_batches)))
        order = edges[0].argsort(kind="stable")
        return [field[order] for field in edges]


def count_tokens(
    docs: DataFrame, pieces: Mapping[str, float], *, text: str = "text"
) -> DataFrame:
    """Append ``n_tokens``, ``n_pretokens`` and the ``log_probability`` of the best segmentation.

    As in SentencePiece, a leading space is added and unknown characters fall back to bytes; no other
    normalization is applied. Ties go to the segmentation with the fewest tokens. Null and empty
    texts have a count of 0, texts and words are never truncated, and rows are processed
    independently. Trie size is bounded regardless of word length, and no shuffle is needed. Existing
    columns with the output names are overwritten, and empty input returns an empty DataFrame.
    """
    output_schema = "n_tokens long, n_pretokens long, log_probability double"
    return apply_kernel(
        docs, whole_text(text), UnigramCounter(pieces).count, output_schema
    )


def token_totals(counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate document, token and pre-token counts per group, including null group keys."""
    sums = (total(name).alias(name) for name in ("n_tokens", "n_pretokens"))
    return counts_df.groupBy(*map(as_column, by)).agg(
        F.count("*").alias("n_documents"), *sums
    )


def _viterbi_forward(
    trie: Trie, edges: list[np.ndarray], initial_state: np.ndarray
) -> np.ndarray:
    """Compute each node's best score and its minimum token count, given the first nodes' state."""
    state = np.repeat([[NO_SCORE], [-NO_SCORE]], len(trie.depth), axis=1)
    state[:, : initial_state.shape[1]] = initial_state
    scores, counts = state
    level_offsets = np.searchsorted(
        edges[0], np.searchsorted(trie.depth, np.arange(WIDE_LEVELS) + 1)
    )
    for low, high in pairwise(level_offsets):
        end, start, edge_score, n_tokens = (field[low:high] for field in edges)
        np.maximum.at(scores, end, path_scores := scores[start] + edge_score)
        best = np.flatnonzero(path_scores == scores[end])
        np.minimum.at(counts, end[best], counts[start[best]] + n_tokens[best])

    score_view = memoryview(scores)
    count_view = memoryview(counts)
    for end, start, edge_score, n_tokens in zip(
        *(memoryview(field[level_offsets[-1] :]) for field in edges)
    ):
        score = score_view[start] + edge_score
        count = count_view[start] + n_tokens
        if (score, count_view[end]) > (score_view[end], count):
            score_view[end], count_view[end] = score, count
    return state


def _pretokenize(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split before each run of spaces; return the pre-tokens and each text's offsets into them."""
    space, empty = (pa.scalar(value, texts.type) for value in (" ", ""))
    prefixed = pc.binary_join_element_wise(
        space, pc.replace_substring(texts, SPACE_MARK, " "), empty
    )
    data, text_offsets = utf8_buffer(
        pc.if_else(pc.equal(texts, empty), texts, prefixed)
    )
    is_space = data == ord(" ")
    is_boundary = np.append(is_space & ~np.roll(is_space, 1), True)
    is_boundary[text_offsets] = True
    offsets = np.flatnonzero(is_boundary)
    return slice_buffer(data, offsets).dictionary_encode(), np.searchsorted(
        offsets, text_offsets
    )
