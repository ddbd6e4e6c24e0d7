"""Predefined queries that run each corpus operator on a full table in a data folder.

The folder contains ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings``, each as
``<name>.parquet``. Large outputs, such as token ids, are reported as digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm import (
    byte_bpe,
    decontamination,
    language_id,
    licenses,
    neighbours,
    quality,
    sharding,
    simhash,
    token_counts,
    url_filter,
)
from shelfcast.llm.url_filter import ALLOW, BLOCK, Rule
from shelfcast.sources.tables import load

URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)
QUERY_SAMPLE_INTERVAL = 100
N_NEIGHBOURS = 10
N_SHARDS = 8


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language. A quarter are ``held_out`` of training for evaluation."""
    docs = load(spark, folder, "documents")
    held_out = _fold_id(4) == 2
    model = language_id.fit_language_model(docs.filter(~held_out))
    return language_id.identify_language(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        "margin",
        "ambiguous",
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality. A fifth are ``held_out`` of training for evaluation."""
    docs = load(spark, folder, "documents")
    held_out = _fold_id(5) == 0
    model = quality.fit_quality_model(
        docs, load(spark, folder, "labels").filter(~held_out)
    )
    return quality.score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "compression_gain"
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's licences, strictest terms, maximum containment and matches as JSON."""
    return licenses.scan_licenses(load(spark, folder, "documents")).select(
        "doc_id",
        F.size("licenses").alias("n_licenses"),
        F.array_join("licenses", ",").alias("licenses"),
        "terms",
        F.array_max("matches.containment").alias("containment"),
        F.to_json("matches").alias("matches"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and its near-duplicate group."""
    grouped = simhash.group_near_duplicates(load(spark, folder, "documents"))
    return grouped.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to its host's reputation."""
    return url_filter.filter_urls(load(spark, folder, "pages"), URL_RULES)


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's BPE token count, with digests of its token ids and decoded bytes."""
    docs = load(spark, folder, "documents")
    ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return byte_bpe.encode_and_decode(docs, byte_bpe.Ranks.load()).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 10 nearest neighbours of each embedding whose id is a multiple of 100."""
    vectors = load(spark, folder, "embeddings")
    queries = vectors.filter(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    nearest = neighbours.search(neighbours.build_index(vectors), queries, N_NEIGHBOURS)
    return nearest.withColumnsRenamed({"neighbour_id": "vec_id", "distance": "score"})


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words that overlap the benchmark, with a digest of matched item ids."""
    docs = load(spark, folder, "documents")
    benchmark = load(spark, folder, "benchmark")
    return decontamination.find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        F.size("spans").alias("n_spans"),
        F.array_min("spans.start").alias("first_hit_offset"),
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's unigram token count, pre-token count and log probability."""
    docs = load(spark, folder, "documents")
    counts = token_counts.count_tokens(docs, token_counts.load_pieces())
    return counts.select("doc_id", "n_tokens", "n_pretokens", "log_probability")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shard, slot, size (including a separator) and checksum.

    The sharding strategy (``law``) is ``rows``: shards are balanced by row count. Adding a shard
    would reassign nearly every row, so ``grown_shard`` is null.
    """
    text_bytes = F.col("text").cast("string").cast("binary")
    return sharding.assign_shards(load(spark, folder, "documents"), N_SHARDS).select(
        "doc_id",
        (F.coalesce(F.length(text_bytes), F.lit(0)).cast("long") + 1).alias("size"),
        F.coalesce(F.crc32(text_bytes), F.lit(0)).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "row_no",
    )


def _fold_id(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
