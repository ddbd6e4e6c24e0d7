"""Convert raw documents to training token ids in five stages, persisting each stage's output.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table folder. Classifiers
are trained on that folder's labelled documents, so the prediction for a text does not depend on
which other texts reached the stage. All stages but the last filter rows without modifying them.

Texts are never truncated, and nulls outside ``text`` never drop a row. Duplicate rows are kept or
dropped together, except that deduplication keeps one. Empty input gives empty output. Extra
columns pass through regardless of name, except for the three that the last stage writes.
"""

import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm import byte_bpe, decontamination, language_id, quality, simhash
from shelfcast.session import build_session
from shelfcast.sources.scratch import Checkpoints, create_scratch_folder
from shelfcast.sources.tables import load


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with an ambiguous language: near-tied scores, null text or no letters."""
    model = language_id.fit_language_model(load(spark, sf_dir, "documents"))
    return _filter_docs(
        docs, lambda texts: language_id.identify_language(texts, model), "NOT ambiguous"
    )


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects, including null and empty texts."""
    examples = load(spark, sf_dir, "documents")
    labels = load(spark, sf_dir, "labels")
    model = quality.fit_quality_model(examples, labels)
    return _filter_docs(
        docs, lambda texts: quality.score_quality(texts, model), "predicted = 1"
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping one row with the smallest ``doc_id`` per group.

    Null and blank texts form a single group.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, radius=2)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap; null texts are kept."""
    benchmark = load(spark, sf_dir, "benchmark")
    return _filter_docs(
        docs,
        lambda texts: decontamination.find_contamination(texts, benchmark),
        "NOT contaminated",
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``; a null text has no tokens.

    ``round_trip`` indicates whether decoding the ids reproduces the original text.
    """
    ranks = byte_bpe.Ranks.load()
    decoded = byte_bpe.encode_and_decode(_wrap_rows(docs), ranks)
    original = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    row = (
        F.col("row")
        .withField("token_ids", F.col("token_ids"))
        .withField("n_tokens", F.size("token_ids").cast("long"))
        .withField("round_trip", F.col("decoded") == original)
    )
    return decoded.select(row.alias("row")).select("row.*").drop("text")


STAGES = [
    ("language_id", keep_identified_languages),
    ("quality", keep_good_quality),
    ("near_dedup", keep_one_of_near_duplicates),
    ("decontamination", keep_uncontaminated),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output.

    Each stage writes Parquet to a new folder named after it, which the next stage reads. The
    folders are created under ``output``, or in the shared scratch space by default.
    """
    output = output or create_scratch_folder(spark, "corpus")
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with Checkpoints():
            stage(spark, docs, sf_dir).write.parquet(f"{output}/{name}")
        docs = spark.read.parquet(f"{output}/{name}")
    return docs


def _filter_docs(
    docs: DataFrame, annotate: Callable[[DataFrame], DataFrame], condition: str
) -> DataFrame:
    return annotate(_wrap_rows(docs)).filter(condition).select("row.*")


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select ``text`` and a struct of the full row, so operators cannot overwrite input columns."""
    return docs.select("text", F.struct("*").alias("row"))


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit("usage: corpus_pipeline.py TABLES OUTPUT")
    run(build_session(), *sys.argv[1:])
