"""Near-duplicate document detection with SimHash.

Texts are read once; after that only keys and 64-bit fingerprints are shuffled. Fingerprints are
deduplicated first, so any number of exact duplicates becomes one row. Fingerprints within the
Hamming radius match on at least one of ``radius + 1`` disjoint bit masks. These masks define the
buckets in which candidates are compared using bit planes. Matching pairs are then grouped into
connected components.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import chain, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shelfcast.functions.values import as_column
from shelfcast.llm.bit_planes import find_close_pairs
from shelfcast.llm.components import connected_components, find_local_roots
from shelfcast.llm.kernels import apply_kernel, prepare_workers, whole_text
from shelfcast.operators.joins import Lookup, join_lookup
from shelfcast.sources.scratch import Checkpoints, materialize

SHINGLE_WORDS = 3
RADIUS = 2
BUCKET_ROWS = 4096
HASH_SEED = 42
BITS = 64
BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


def add_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, *, text: str = "text"
) -> DataFrame:
    """Append ``fingerprint``: the bits that are set in over half the XXH64 hashes of the shingles.

    Text is split on ASCII whitespace with A-Z lowercased, and every occurrence of a shingle counts.
    A text shorter than ``shingle_words`` is a single shingle; null or blank text has fingerprint 0.
    """
    kernel = partial(_compute_fingerprints, shingle_words)
    return apply_kernel(docs, whole_text(text), kernel, "fingerprint long")


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's key, ``fingerprint``, ``component_id`` and ``component_size``.

    Fingerprints are connected when their Hamming distance is at most ``radius``, and a component's
    ID is its smallest key. Null and blank texts are matched like any other, and duplicate rows each
    get a result. Rows with null keys are matched too; a component with only null keys has a null
    ID. Texts are never truncated, other columns are ignored, and empty input returns an empty
    DataFrame.
    """
    texts_df = docs.select(as_column(key).alias("doc"), as_column(text).alias("text"))
    with Checkpoints() as checkpoints:
        fingerprints_df = materialize(
            add_fingerprints(texts_df, shingle_words).drop("text")
        )
        component_lookup = Lookup.of(
            _find_duplicate_components(fingerprints_df, radius)
        )
        checkpoints.retain_only(fingerprints_df, component_lookup.rows)
    return component_lookup.join_to(fingerprints_df, ["fingerprint"], "left").select(
        F.col("doc").alias(key),
        "fingerprint",
        F.coalesce("component_id", "doc").alias("component_id"),
        F.coalesce("component_size", F.lit(1)).alias("component_size"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep only the row with the smallest key in each component, preserving all columns.

    Null keys sort last, and ties on the key are broken by a hash of the text. If both are equal, an
    arbitrary row is kept. Texts are shuffled only if the set of rows to drop is too large to
    broadcast. Any input column names are allowed, and empty input returns an empty DataFrame.
    """
    keyed_df = docs.select(
        _dedup_sort_key(key, text).alias("doc"), F.struct("*").alias("row")
    )
    texts_df = docs.select(
        _dedup_sort_key(key, text).alias("doc"), as_column(text).alias("text")
    )
    with Checkpoints() as checkpoints:
        grouped_df = group_near_duplicates(texts_df, shingle_words, radius, key="doc")
        duplicate_lookup = Lookup.of(
            grouped_df.filter(F.col("component_size") > 1)
            .groupBy("doc", (F.col("doc") == F.col("component_id")).alias("one_stays"))
            .count()
            .filter(~F.col("one_stays") | (F.col("count") > 1))
            .drop("count")
        )
        checkpoints.retain_only(duplicate_lookup.rows)
    flagged_df = duplicate_lookup.join_to(keyed_df, ["doc"], "left")
    deduped_df = flagged_df.filter(F.col("one_stays").isNull())
    if not duplicate_lookup.rows.filter("one_stays").isEmpty():
        deduped_df = deduped_df.unionByName(
            flagged_df.filter("one_stays").dropDuplicates(["doc"])
        )
    return deduped_df.select("row.*")


def link_fingerprints(
    fingerprints_df: DataFrame, radius: int = RADIUS, bucket_rows: int = BUCKET_ROWS
) -> DataFrame:
    """Return edges between distinct fingerprints with the same connectivity as all close pairs.

    Each task scans its buckets in order and emits fewer edges per bucket than the bucket has rows.
    """
    if not 0 <= radius < BITS:
        raise ValueError(f"the radius must be from 0 to {BITS - 1}")
    prepare_workers(fingerprints_df.sparkSession)
    return (
        _assign_buckets(fingerprints_df, radius, bucket_rows)
        .repartition("mask", "bits")
        .sortWithinPartitions("mask", "bits", "fingerprint")
        .mapInArrow(partial(_link_buckets, radius), "one long, other long")
    )


def _dedup_sort_key(key: str, text: str) -> Column:
    key_col = as_column(key)
    digest = F.xxhash64(as_column(text).cast("string"))
    return F.struct(
        key_col.isNull().alias("unnamed"), key_col.alias("key"), digest.alias("digest")
    )


def _find_duplicate_components(fingerprints_df: DataFrame, radius: int) -> DataFrame:
    """Return each fingerprint's component ID and size, for components with more than one row."""
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(
            F.min("doc").alias("first"), F.count("*").alias("copies")
        )
    )
    roots_df = connected_components(link_fingerprints(distinct_df, radius)).toDF(
        "fingerprint", "root"
    )
    members_df = distinct_df.join(roots_df.hint("merge"), "fingerprint", "left")
    members_df = materialize(
        members_df.withColumn("root", F.coalesce("root", "fingerprint"))
    )
    components_df = (
        members_df.groupBy("root")
        .agg(
            F.min("first").alias("component_id"),
            F.sum("copies").alias("component_size"),
        )
        .filter(F.col("component_size") > 1)
    )
    return join_lookup(
        members_df.select("fingerprint", "root"), components_df, ["root"]
    ).drop("root")


def _assign_buckets(
    fingerprints_df: DataFrame, radius: int, bucket_rows: int
) -> DataFrame:
    """Bucket fingerprints by their ``bits`` under a ``mask``, so every close pair shares a bucket.

    Rows in an oversized bucket differ only outside its mask, so close pairs also match on one of
    ``radius + 1`` subsets of the remaining bits. Buckets are split this way until none is oversized.
    """
    pending_df = fingerprints_df.select(
        "fingerprint", _signed_long_literal(0).alias("mask")
    )
    bucket_dfs = []
    splits = {0: _initial_masks(fingerprints_df.count(), radius, bucket_rows)}
    while splits:
        entries = (
            (_signed_long_literal(mask), F.array(*map(_signed_long_literal, refined)))
            for mask, refined in splits.items()
        )
        child_masks = F.create_map(*chain.from_iterable(entries))[F.col("mask")]
        bucketed_df = pending_df.select(
            "fingerprint", F.explode(child_masks).alias("mask")
        )
        bucketed_df = bucketed_df.withColumn("bits", F.expr("fingerprint & mask"))
        is_splittable = F.bit_count("mask") < BITS - radius
        sizes_df = bucketed_df.filter(is_splittable).groupBy("mask", "bits").count()
        oversized = Lookup.of(sizes_df.filter(F.col("count") > bucket_rows))
        masks = (
            oversized.rows.agg(F.collect_set("mask")).first()[0]
            if oversized.n_bytes
            else []
        )
        if splits := {mask: _refine_mask(mask, radius) for mask in masks}:
            flagged_df = oversized.join_to(bucketed_df, ["mask", "bits"], "left")
            pending_df = materialize(flagged_df.filter(F.col("count").isNotNull()))
            bucketed_df = flagged_df.filter(F.col("count").isNull())
        bucket_dfs.append(bucketed_df.select("mask", "bits", "fingerprint"))
    return reduce(DataFrame.union, bucket_dfs)


def _initial_masks(n_fingerprints: int, radius: int, bucket_rows: int) -> list[int]:
    """Return masks wide enough that the average bucket starts below the size limit."""
    masks = _refine_mask(0, radius)
    while (width := min(map(int.bit_count, masks))) < BITS - radius:
        if n_fingerprints >> width <= bucket_rows // 2:
            break
        masks = sorted(
            {refined for mask in masks for refined in _refine_mask(mask, radius)}
        )
    return masks


def _refine_mask(mask: int, radius: int) -> list[int]:
    unmasked_bits = [1 << bit for bit in range(BITS) if not mask >> bit & 1]
    return [
        mask | sum(unmasked_bits[offset :: radius + 1]) for offset in range(radius + 1)
    ]


def _signed_long_literal(bits: int) -> Column:
    return F.lit((bits + 2**63) % 2**64 - 2**63).cast("long")


def _link_buckets(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for fingerprints, sizes in _iter_complete_buckets(batches):
        pairs = find_close_pairs(
            fingerprints.view(np.uint64), np.repeat(sizes.cumsum(), sizes), radius
        )
        roots = fingerprints[find_local_roots(len(fingerprints), *pairs)]
        is_non_root = roots != fingerprints
        yield pa.record_batch(
            {"one": fingerprints[is_non_root], "other": roots[is_non_root]}
        )


def _iter_complete_buckets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield fingerprints and bucket sizes, buffering the last bucket as it may span batches."""
    buffer = np.empty((3, 0), np.int64)
    for batch in batches:
        buffer = np.hstack([buffer, [column.to_numpy() for column in batch.columns]])
        bucket_ends = (
            np.flatnonzero((buffer[:2, 1:] != buffer[:2, :-1]).any(axis=0)) + 1
        )
        if len(bucket_ends):
            yield buffer[2, : bucket_ends[-1]], np.diff(bucket_ends, prepend=0)
            buffer = buffer[:, bucket_ends[-1] :]
    if buffer.size:
        yield buffer[2], np.array([buffer.shape[1]])


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> list[np.ndarray]:
    hashes = [
        _hash_shingles(t, shingle_words)
        for t in texts.cast(pa.large_binary()).to_pylist()
    ]
    shingle_counts = np.fromiter(map(len, hashes), np.int64)
    bin_offsets = np.repeat(256 * np.arange(len(texts)), shingle_counts)
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ BYTE_TO_BITS
        for byte in np.concatenate(hashes).view(np.uint8).reshape(-1, 8).T
    ]
    majority_bits = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return [np.packbits(majority_bits, axis=1, bitorder="little").view("<i8").ravel()]


def _hash_shingles(text: bytes, shingle_words: int) -> np.ndarray:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    return np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), "<u8"
    )
