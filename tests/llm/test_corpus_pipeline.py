"""Tests for the five pipeline stages on a synthetic corpus with injected cases and on the test tables."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from corpus_pipeline import STAGES, run
from tests.llm.support import LONG_TEXT, junk, make_text_df, prose, add_extra_columns
from tests.support import data_folder, rows_of

LANGUAGES = ("west", "south", "hill")
BENCHMARK_QUESTION = prose(30, 9000)
CLEAN_DOCS = [
    (prose(120, seed, lang), lang) for lang in LANGUAGES for seed in range(40)
]
JUNK_DOCS = [
    (junk(120, seed, lang), lang) for lang in LANGUAGES for seed in range(50, 66)
]
ESSAY = prose(20_000, 7000)
# Pairs of (text, stage expected to drop it). A stage of None means the text is retained.
INJECTED_CASES = [
    (ESSAY, None),
    (f"{prose(900, 7001)} {BENCHMARK_QUESTION}", None),
    (None, "language_id"),
    ("404 404 404", "language_id"),
    (junk(200, 7002), "quality"),
    (CLEAN_DOCS[3][0], "near_dedup"),
    (f"{ESSAY} thing", "near_dedup"),
    (f"{prose(100, 7003)} {BENCHMARK_QUESTION}", "decontamination"),
]
CONFLICTING_COLUMNS = (
    "row",
    "score",
    "ambiguous",
    "predicted",
    "fingerprint",
    "doc",
    "spans",
    "decoded",
)


@pytest.fixture(scope="module")
def tables(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("corpus")
    texts, languages = zip(
        *CLEAN_DOCS, *JUNK_DOCS, *((text, None) for text, _ in INJECTED_CASES)
    )
    labels = [1] * len(CLEAN_DOCS) + [0] * len(JUNK_DOCS)
    table_data = {
        "documents": {"doc_id": range(len(texts)), "text": texts, "lang": languages},
        "labels": {"doc_id": range(len(labels)), "quality": labels},
        "benchmark": {"item_id": [0], "text": [BENCHMARK_QUESTION]},
    }
    for name, columns in table_data.items():
        pq.write_table(pa.table(columns), data_dir / f"{name}.parquet")
    return str(data_dir)


def test_each_stage_drops_only_expected_documents(spark, tables, tmp_path):
    result_df = run(spark, tables, str(tmp_path))
    drop_stages = (
        [None] * len(CLEAN_DOCS)
        + ["quality"] * len(JUNK_DOCS)
        + [stage for _, stage in INJECTED_CASES]
    )
    remaining_ids = set(range(len(drop_stages)))
    for name, _ in STAGES:
        remaining_ids -= {
            doc_id
            for doc_id, drop_stage in enumerate(drop_stages)
            if drop_stage == name
        }
        assert sorted(pq.read_table(tmp_path / name)["doc_id"].to_pylist()) == sorted(
            remaining_ids
        )
    assert result_df.where("round_trip AND n_tokens = size(token_ids)").count() == len(
        remaining_ids
    )


@pytest.mark.parametrize(
    "name, kept",
    [
        ("language_id", [None, 2, 2, 3]),
        ("quality", [None, 2, 2, 3]),
        ("near_dedup", [None, 0, 2, 3]),
        ("decontamination", [None, 0, 1, 2, 2, 3]),
        ("byte_bpe", [None, 0, 1, 2, 2, 3]),
    ],
)
def test_stage_handles_edge_case_rows_and_empty_input(spark, tables, name, kept):
    stage = dict(STAGES)[name]
    duplicate_row = (2, prose(100, 500))
    rows = [
        (0, None),
        (1, ""),
        duplicate_row,
        duplicate_row,
        (3, LONG_TEXT),
        (None, prose(100, 501)),
    ]
    docs = add_extra_columns(make_text_df(spark, rows), *CONFLICTING_COLUMNS)
    result_df = stage(spark, docs, tables)
    assert rows_of(result_df, "doc_id", *CONFLICTING_COLUMNS) == [
        (doc_id, *CONFLICTING_COLUMNS) for doc_id in kept
    ]
    assert result_df.dtypes == docs.dtypes or name == "byte_bpe"
    assert stage(spark, docs.limit(0), tables).count() == 0


def test_pipeline_retains_and_tokenizes_most_high_quality_documents(spark):
    data_dir = data_folder("sf0.01")
    retained = run(spark, data_dir).drop("token_ids").toArrow().to_pandas()
    labels = pq.read_table(f"{data_dir}/labels.parquet").to_pandas()
    retention_rate = labels.doc_id.isin(retained.doc_id).groupby(labels.quality).mean()
    assert retained.round_trip.all() and retained.doc_id.is_unique
    assert retention_rate[0] < 0.1 and retention_rate[1] > 0.85
