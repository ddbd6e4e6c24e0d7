"""Tests for executor-side and driver-side histogram aggregation in a boosting pass."""

import pickle
from operator import add

import numpy as np
from pyspark import RDD, TaskContext

from shelfcast.models import blocks


def test_large_inputs_are_aggregated_on_executors(spark, monkeypatch):
    monkeypatch.setattr(blocks, "LARGE_PARTITION_ROWS", 100)
    df = spark.range(0, 1000, 1, 2)
    df = df.selectExpr("0 AS group", "array(float(id)) AS inputs", "float(1) AS label")
    with blocks.ClusterBlocks(df, 1000) as cluster_blocks:
        totals = cluster_blocks.total(
            lambda block: {"rows": len(block.label)},
            add,
            lambda _key, n_rows: (n_rows, TaskContext.get() is not None),
        )
    assert totals == {"rows": (1000, True)}


def test_small_input_aggregates_are_compressed_before_collect(spark, monkeypatch):
    df = spark.range(0, 1000, 1, 2)
    df = df.selectExpr(
        "0 AS group", "array(float(id)) AS inputs", "float(id % 10) AS label"
    )
    collected, collect = [], RDD.collect
    monkeypatch.setattr(
        RDD, "collect", lambda rdd: collected.append(collect(rdd)) or collected[-1]
    )
    with blocks.ClusterBlocks(df, 1000) as cluster_blocks:
        totals = cluster_blocks.total(
            lambda block: {
                "labels": np.bincount(block.label.astype(int), minlength=50_000)
            },
            add,
            lambda _key, counts: counts.tolist(),
        )
    assert totals == {"labels": [100] * 10 + [0] * 49_990}
    assert collected and len(pickle.dumps(collected)) < 10_000
