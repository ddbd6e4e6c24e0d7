"""Tests for shard assignment against a reference Feistel network over sorted keys."""

import math
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shelfcast.llm import queries
from shelfcast.llm.sharding import (
    FeistelPermutation,
    assign_shards,
    row_number_at,
    write_shards,
)
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    make_text_df,
    runs_python,
    add_extra_columns,
)
from tests.support import count_plan_operators, data_folder, rows_of


def reference_position(index: int, size: int, seed: int = 42) -> int:
    height = math.ceil(math.sqrt(size))
    while True:
        for round_number in range(1, 9):
            left, right = divmod(index, math.ceil(size / height))
            round_hash = 42
            for value, n_bytes in ((seed, 8), (round_number, 4), (right, 8)):
                round_hash = xxh64_intdigest(
                    value.to_bytes(n_bytes, "little"), round_hash
                )
            index = (
                right * height + (left + round_hash - (round_hash >> 63 << 64)) % height
            )
        if index < size:
            return index


@pytest.mark.parametrize("size", [1, 2, 3, 7, 64, 65, 1001])
def test_permutation_is_bijective_and_round_trips(spark, size):
    permutation = FeistelPermutation(size)
    permuted_df = spark.range(size).withColumn(
        "position", permutation.forward(F.col("id"))
    )
    restored_df = permuted_df.withColumn(
        "back", permutation.backward(F.col("position"))
    )
    ids, positions, restored_ids = zip(*rows_of(restored_df))
    assert ids == restored_ids == tuple(sorted(positions))
    assert list(positions) == [reference_position(index, size) for index in ids]


def test_permutation_supports_a_trillion_rows(spark):
    size = 10**12 + 1
    tail_df = spark.range(size - 5, size).select(
        "id", FeistelPermutation(size).forward(F.col("id"))
    )
    assert rows_of(tail_df) == [
        (n, reference_position(n, size)) for n in range(size - 5, size)
    ]


def test_shard_assignment_depends_on_seed_not_input_order(spark):
    docs = spark.range(2000).toDF("doc_id")
    baseline, reordered, reseeded = (
        np.array(rows_of(assign_shards(df, 8, seed), "doc_id", "shard", "slot"))
        for df, seed in (
            (docs, 1),
            (docs.orderBy(F.rand(0)).repartition(5), 1),
            (docs, 2),
        )
    )
    assert (baseline == reordered).all() and (
        baseline[:, 1] == reseeded[:, 1]
    ).mean() < 0.2
    assert abs(np.corrcoef(baseline[:, 0], baseline[:, 2])[0, 1]) < 0.1


def test_edge_case_and_duplicate_rows_get_unique_slots(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (9, LONG_TEXT),
        *[(3, "same")] * 4,
        (None, None),
        (None, "b"),
    ]
    docs = add_extra_columns(
        make_text_df(spark, rows),
        "shard",
        "SLOT",
        "row_no",
        "row",
        "identity",
        "_group",
    )
    sharded_df = assign_shards(
        docs.withColumn("tags", F.create_map(F.lit(1), F.lit(2))), 4
    )
    assert rows_of(sharded_df, "doc_id", "text", "row") == rows_of(
        docs, "doc_id", "text", "row"
    )
    assert rows_of(sharded_df, "slot", "shard") == [
        divmod(n, 4) for n in range(len(rows))
    ]
    assert assign_shards(documents(spark, []), 4).count() == 0


def test_shuffles_full_rows_once_without_python_udfs(spark):
    sharded_df = assign_shards(documents(spark, ["a", "b"]), 8)
    assert count_plan_operators(sharded_df, "Exchange") == 2 and not runs_python(
        sharded_df
    )


def test_written_shards_are_sorted_by_slot_and_map_back_to_row_numbers(spark, tmp_path):
    write_shards(
        assign_shards(spark.range(50).toDF("doc_id"), 3), f"{tmp_path}/out", 10
    )
    files = sorted(Path(tmp_path, "out", "shard=0").rglob("*.parquet"))
    slots = [pq.ParquetFile(file).read()["slot"].to_pylist() for file in files]
    assert slots == [list(range(10)), list(range(10, 17))]
    row_number = row_number_at(F.col("shard"), F.col("slot"), n_rows=50, n_shards=3)
    assert (
        spark.read.parquet(f"{tmp_path}/out")
        .filter(row_number == F.col("doc_id"))
        .count()
        == 50
    )


def test_corpus_documents_have_expected_shard_size_and_checksum(spark):
    data_dir = data_folder("sf0.01")
    texts = (
        pq.read_table(f"{data_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    actual = collect_sorted(queries.document_shards(spark, data_dir))
    for index, (data, row) in enumerate(
        zip(map(str.encode, texts), actual, strict=True)
    ):
        assert (row["size"], row["text_crc32"]) == (len(data) + 1, crc32(data))
        assert (row["slot"], row["shard"]) == divmod(
            reference_position(index, len(texts)), 8
        )
