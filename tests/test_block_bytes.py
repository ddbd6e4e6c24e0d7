"""Tests for serialization of the cached blocks read by each boosting pass, on synthetic series."""

import pickle

import numpy as np
import pyarrow as pa
import pytest

from shelfcast.functions.matrices import from_matrix
from shelfcast.models.blocks import TaskBlocks, to_blocks
from shelfcast.models.boosted import quantile_outputs
from shelfcast.models.growing import fit_boosters

SERIES, DAY = np.divmod(np.arange(60_000), 1000)


def make_trained_block(label: np.ndarray):
    inputs = from_matrix(np.column_stack([SERIES, DAY % 7]).astype("float32"))
    batch = pa.record_batch(
        {"group": np.zeros(len(DAY), int), "inputs": inputs, "label": label}
    )
    task_blocks = TaskBlocks(to_blocks([batch]))
    fit_boosters(task_blocks, quantile_outputs(n_trees=3))
    return task_blocks._blocks[0]


def test_repetitive_arrays_and_integer_labels_serialize_compactly():
    block = make_trained_block(np.float32(SERIES % 5 + DAY % 7))
    serialized = pickle.dumps(block)
    assert len(serialized) < 2 * len(DAY)
    np.testing.assert_equal(pickle.loads(serialized), block)


@pytest.mark.parametrize("odd_one", [0.5, -1, 256, 65_535, 65_536])
def test_labels_round_trip_losslessly(odd_one):
    label = np.float32([odd_one, *DAY[1:] % 7])
    assert np.array_equal(
        pickle.loads(pickle.dumps(make_trained_block(label))).label, label
    )
