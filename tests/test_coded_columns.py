"""Tests for dictionary encoding of columns before binning, on synthetic series."""

import pickle

import numpy as np

from shelfcast.models import blocks
from shelfcast.models.binning import CodedColumn
from shelfcast.models.growing import Block

SERIES, DAY = np.divmod(np.arange(200_000), 400)


def test_repetitive_columns_serialize_compactly():
    for column in (SERIES, DAY % 7):
        encoded = CodedColumn.of(column)
        serialized = pickle.dumps(encoded)
        assert len(serialized) < len(column) / 10
        np.testing.assert_equal(pickle.loads(serialized), encoded)


def test_blocks_are_concatenated_without_reencoding_rows(monkeypatch):
    column = np.float32(np.where(DAY == 3, np.nan, SERIES))
    chunks = [
        Block(0, [CodedColumn.of(part)], part, {}) for part in np.array_split(column, 3)
    ]
    expected = CodedColumn.of(column)
    lengths = []
    encode = CodedColumn.of
    monkeypatch.setattr(
        CodedColumn, "of", lambda rows: lengths.append(len(rows)) or encode(rows)
    )
    np.testing.assert_equal(
        blocks._concat_blocks(chunks), Block(0, [expected], column, {})
    )
    assert sum(lengths) < 2 * len(expected.values)
