"""Byte-level BPE encoding and decoding using the merge ranks in a ``.tiktoken`` file."""

import base64
import os
import sys
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.values import ColumnOrName, as_column
from shelfcast.llm.kernels import (
    apply_kernel,
    prefix_sums,
    slice_buffer,
    utf8_buffer,
    whole_text,
)
from shelfcast.llm.pair_merging import PairTable, encode_piece
from shelfcast.llm.pretokens import find_pretoken_bounds

DEFAULT_FILE = "byte_bpe_50k.tiktoken"
SHORT_BYTES = 128
CACHE_BYTES = 64 * 2**20
# Memory overhead per cache entry, excluding the piece's bytes and token ids.
ENTRY_BYTES = 150
ENCODED = "token_ids array<int>, token_offsets array<int>"
DECODED = "decoded binary"


class Ranks:
    """A BPE vocabulary in which a token's id is also its merge rank; lower ranks merge first."""

    def __init__(self, ranks: dict[bytes, int]):
        if any(bytes([value]) not in ranks for value in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for every single byte"
            )
        self.ranks, self._cached_bytes = ranks, 0

    @classmethod
    def load(cls, path: str | None = None) -> "Ranks":
        """Load a file with one base64 token and rank per line, by default from ``TOKENIZER_DIR``."""
        file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        lines = map(bytes.split, file.read_bytes().splitlines())
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}
        )

    def __reduce__(self):
        return Ranks, (self.ranks,)

    def encode(self, texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Return each text's token ids and the starting byte offset of each token."""
        data, text_bounds = utf8_buffer(texts)
        pieces = slice_buffer(
            data, find_pretoken_bounds(data, text_bounds)
        ).dictionary_encode()
        packed = self._packed_ids(pieces.dictionary.to_numpy(False))
        ids = utf8_buffer(packed.take(pieces.indices))[0].view(np.int32)
        starts = prefix_sums(self._lengths[ids])
        bounds = np.searchsorted(starts, text_bounds)
        offsets = (starts[:-1] - np.repeat(text_bounds[:-1], np.diff(bounds))).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(bounds, ids), pa.ListArray.from_arrays(
            bounds, offsets
        )

    def decode(self, id_lists: pa.Array) -> list[pa.Array]:
        """Decode each list of ids to bytes, or to null if any id is not in the vocabulary."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._tokens)))
        )
        bounds = prefix_sums(pc.list_value_length(id_lists).fill_null(0).to_numpy())
        lists = pa.ListArray.from_arrays(bounds, tokens, mask=id_lists.is_null())
        return [pc.binary_join(lists, pa.scalar(b""))]

    def round_trip(self, texts: pa.Array) -> list[pa.Array]:
        """Return the ids and offsets from :meth:`encode`, followed by the decoded bytes."""
        ids, offsets = self.encode(texts)
        return [ids, offsets, *self.decode(ids)]

    def _packed_ids(self, pieces: np.ndarray) -> pa.Array:
        """Return packed int32 ids for distinct pieces, running BPE merges only on cache misses."""
        if self._cached_bytes > CACHE_BYTES:
            del self._cache
            self._cached_bytes = 0
        packed = np.fromiter(map(self._cache.get, pieces), object)
        misses = np.equal(packed, None)
        packed[misses] = self._merge(pieces[misses])
        self._cache.update(zip(pieces[misses], packed[misses]))
        self._cached_bytes += ENTRY_BYTES * misses.sum() + sum(
            map(len, [*pieces[misses], *packed[misses]])
        )
        return pa.array(packed, pa.large_binary())

    def _merge(self, pieces: np.ndarray) -> np.ndarray:
        packed = np.empty_like(pieces)
        is_short = np.fromiter(map(len, pieces), int) <= SHORT_BYTES
        ids, bounds = self._pairs.merge_all(
            *utf8_buffer(pa.array(pieces[is_short], pa.binary()))
        )
        packed[is_short] = slice_buffer(
            ids.view(np.uint8), ids.itemsize * bounds
        ).to_numpy(False)
        for index in np.flatnonzero(~is_short):
            packed[index] = np.int32(encode_piece(pieces[index], self.ranks)).tobytes()
        return packed

    @cached_property
    def _cache(self) -> dict[bytes, bytes]:
        """Piece-to-ids cache, seeded with the vocabulary since a whole token is never split."""
        return {
            token: rank.to_bytes(4, sys.byteorder) for token, rank in self.ranks.items()
        }

    @cached_property
    def _pairs(self) -> PairTable:
        return PairTable(self.ranks)

    @cached_property
    def _tokens(self) -> pa.Array:
        by_id = {rank: token for token, rank in self.ranks.items()}
        return pa.array(
            [by_id.get(rank) for rank in range(max(by_id) + 1)], pa.binary()
        )

    @cached_property
    def _lengths(self) -> np.ndarray:
        return pc.binary_length(self._tokens).fill_null(0).to_numpy()


def encode(docs: DataFrame, ranks: Ranks, *, text: str = "text") -> DataFrame:
    """Append ``token_ids`` and ``token_offsets``, the 0-based UTF-8 byte offset of each token.

    There are no special tokens. Null or empty texts produce no tokens, texts are never truncated,
    and rows are encoded independently. Each worker caches merged pieces and resets the cache when
    it exceeds ``CACHE_BYTES``. Among pairs of equal rank, the leftmost merges first. New columns
    replace existing columns with the same names, and empty input gives empty output.
    """
    return apply_kernel(docs, whole_text(text), ranks.encode, ENCODED)


def decode(encoded: DataFrame, ranks: Ranks, *, ids: str = "token_ids") -> DataFrame:
    """Decode the token ids and append the resulting bytes as ``decoded``.

    The column is binary because a token sequence may end mid-character. An empty list decodes to
    empty bytes; a null list, or one with a null or unknown id, decodes to null.
    """
    return apply_kernel(
        encoded, as_column(ids).cast("array<int>"), ranks.decode, DECODED
    )


def encode_and_decode(
    docs: DataFrame, ranks: Ranks, *, text: str = "text"
) -> DataFrame:
    """Apply :func:`encode` then :func:`decode`, using one Python worker per task instead of two."""
    return apply_kernel(
        docs, whole_text(text), ranks.round_trip, f"{ENCODED}, {DECODED}"
    )


def token_bytes(
    first: Column,
    end: Column,
    text: ColumnOrName = "text",
    offsets: ColumnOrName = "token_offsets",
) -> Column:
    """Extract the bytes of the 0-based token range ``[first, end)`` by offset, without ranks."""
    data = whole_text(text).cast("binary")
    start, stop = (
        F.coalesce(F.get(as_column(offsets), i), F.length(data)) for i in (first, end)
    )
    return F.substring(data, start + 1, stop - start)
