"""Tests for SimHash near-duplicate grouping against brute-force pairwise fingerprint comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash

from shelfcast.functions import sizes
from shelfcast.llm import queries, simhash
from shelfcast.llm.bit_planes import find_close_pairs
from shelfcast.llm.components import connected_components
from shelfcast.llm.simhash import (
    drop_near_duplicates,
    group_near_duplicates,
    link_fingerprints,
)
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    make_text_df,
    prose,
    add_extra_columns,
)
from tests.support import data_folder, rows_of, make_df


def plain_fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[k : k + 3]) for k in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def reference_clusters(texts: list, radius: int = 2) -> list[tuple[int, int]]:
    fingerprints = list(map(plain_fingerprint, texts))
    pairs = combinations(range(len(fingerprints)), 2)
    edges = (
        (i, j)
        for i, j in pairs
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= radius
    )
    return list(
        zip(
            fingerprints,
            reference_connected_components(range(len(fingerprints)), edges).values(),
        )
    )


def make_clustered_fingerprints(n: int, max_flips: int) -> np.ndarray:
    rng = random.Random(n)
    centres = [0, 2**64 - 1, rng.getrandbits(64)]
    flips = (rng.sample(range(64), rng.randint(0, max_flips)) for _ in range(n))
    fingerprints = {
        rng.choice(centres) ^ sum(1 << bit for bit in bits) for bits in flips
    }
    return np.array(sorted(fingerprints), np.uint64)


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7])
def test_bit_sliced_comparison_matches_brute_force_hamming_distance(radius):
    fingerprints = np.append(np.uint64(0), make_clustered_fingerprints(500, 5))
    bucket_sizes = np.array([64, 1, 2, 130, 61, len(fingerprints) - 258])
    bucket_ends = np.repeat(bucket_sizes.cumsum(), bucket_sizes)
    pairs = [
        (i, j) for i in range(len(fingerprints)) for j in range(i + 1, bucket_ends[i])
    ]
    expected = [
        (i, j)
        for i, j in pairs
        if int(fingerprints[i] ^ fingerprints[j]).bit_count() <= radius
    ]
    assert (
        expected
        and sorted(zip(*find_close_pairs(fingerprints, bucket_ends, radius)))
        == expected
    )


def test_oversized_buckets_are_split_without_losing_edges(spark):
    fingerprints = make_clustered_fingerprints(900, 4).view(np.int64).tolist()
    fingerprint_df = make_df(spark, list(zip(fingerprints)), "fingerprint long")
    bucket_sizes = (
        simhash._assign_buckets(fingerprint_df, 2, bucket_rows=40)
        .groupBy("mask", "bits")
        .count()
    )
    assert max(row["count"] for row in bucket_sizes.collect()) <= 40
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 17)
    try:
        actual = rows_of(
            connected_components(link_fingerprints(fingerprint_df, 2, bucket_rows=40))
        )
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    edges = (
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= 2
    )
    assert actual == sorted(
        pair
        for pair in reference_connected_components(fingerprints, edges).items()
        if pair[0] != pair[1]
    )


def test_large_corpus_starts_with_wider_masks_that_tolerate_any_two_bit_flips():
    masks = simhash._initial_masks(3 * 10**10, radius=2, bucket_rows=4096)
    assert len(masks) == 9 and min(mask.bit_count() for mask in masks) >= 35
    for bit_a, bit_b in combinations(range(64), 2):
        assert not all(mask & (1 << bit_a | 1 << bit_b) for mask in masks)


def test_connected_components_on_chain_star_and_duplicate_edges(spark):
    chain = random.Random(0).sample(range(300), 300)
    edges = [*zip(chain, chain[1:]), *((5000, leaf) for leaf in range(1000, 1500))]
    edges += [*edges[:5], (9, 9), (None, 3)]
    result_df = connected_components(make_df(spark, edges, "a int, b int"))
    assert dict(rows_of(result_df)) == (
        dict.fromkeys(range(1, 300), 0)
        | dict.fromkeys([*range(1001, 1500), 5000], 1000)
    )


@pytest.mark.parametrize("broadcast_bytes", [sizes.MAX_BROADCAST_BYTES, -1])
def test_groups_edge_case_long_and_edited_texts(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(sizes, "MAX_BROADCAST_BYTES", broadcast_bytes)
    edited_texts = [f"{prose(3000, 1)} {prose(n, n)}" for n in range(0, 60, 3)]
    texts = [
        *EDGE_CASE_TEXTS,
        *edited_texts,
        LONG_TEXT,
        f"{LONG_TEXT} more",
        "É A",
        "é a",
        "É\x0ba",
    ]
    texts += ["x y"] * 40
    rows = collect_sorted(group_near_duplicates(documents(spark, texts)))
    actual = [(row["fingerprint"] % 2**64, row["component_id"]) for row in rows]
    assert actual == reference_clusters(texts)
    assert rows[-1]["component_size"] == 40


def test_handles_null_and_duplicate_keys(spark):
    docs = make_text_df(spark, [(None, "a"), (4, "a"), (4, "a"), (2, "b"), (None, "c")])
    result_df = group_near_duplicates(
        add_extra_columns(docs, "fingerprint", "doc", "component_id")
    )
    assert rows_of(result_df, "doc_id", "component_id", "component_size") == [
        (None, None, 1),
        (None, 4, 3),
        (2, 2, 1),
        (4, 4, 3),
        (4, 4, 3),
    ]


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    rows = [
        (None, "a"),
        (4, "a"),
        (4, "a"),
        (5, "A"),
        (5, "b"),
        (None, "c"),
        (None, "c"),
    ]
    docs = add_extra_columns(
        make_text_df(spark, [*rows, (7, None), (8, " ")]), "row", "doc", "one_stays"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert rows_of(deduplicated_df, "doc_id", "text") == [
        (None, "c"),
        (4, "a"),
        (5, "b"),
        (7, None),
    ]


def test_empty_table(spark):
    assert group_near_duplicates(documents(spark, [])).count() == 0
    assert drop_near_duplicates(documents(spark, [])).count() == 0


def test_corpus_groups_match_brute_force(spark):
    data_dir = data_folder("sf0.01")
    texts = (
        pq.read_table(f"{data_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    actual = collect_sorted(queries.near_duplicate_groups(spark, data_dir))
    expected = [
        (f"{fingerprint:016x}", component_id)
        for fingerprint, component_id in reference_clusters(texts)
    ]
    assert [(row["fingerprint"], row["component_id"]) for row in actual] == expected
