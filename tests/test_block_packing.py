"""Tests for how training rows are partitioned and stored on the executors."""

import pickle

from shelfcast.models import blocks
from tests.support import list_checkpoint_folders

N_ROWS, N_FEATURES = 40_000, 20


def test_rows_are_evenly_partitioned_and_use_about_one_byte_per_feature(spark):
    inputs_expr = f"array_repeat(float(id % 50), {N_FEATURES}) AS inputs"
    df = spark.range(0, N_ROWS, 1, 1).selectExpr(
        "id % 3 AS group", inputs_expr, "float(1) AS label"
    )
    checkpoints_before = list_checkpoint_folders(spark)
    with blocks.ClusterBlocks(df, N_ROWS, 3) as cluster_blocks:
        (cached_rdd,) = cluster_blocks._held
        n_bytes = cached_rdd.map(lambda block: len(pickle.dumps(block))).sum()
        partition_sizes = (
            cached_rdd.map(lambda block: len(block.label)).glom().map(sum).collect()
        )
    assert n_bytes < 1.5 * N_FEATURES * N_ROWS
    assert sum(partition_sizes) == N_ROWS and max(partition_sizes) < 1.2 * min(
        partition_sizes
    )
    assert list_checkpoint_folders(spark) <= checkpoints_before
