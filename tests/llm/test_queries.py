"""Smoke tests for every corpus query on empty tables and null-filled tables with conflicting columns."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from shelfcast.llm import queries
from tests.support import data_folder

TABLES = ("documents", "labels", "benchmark", "pages", "embeddings")
CONFLICTING_COLUMNS = (
    "held_out",
    "score",
    "size",
    "rank",
    "host",
    "key",
    "count",
    "n_tokens",
    "a.b",
    "row",
)
# Expected row count per query, given three input rows whose non-key fields are null.
QUERIES = {
    queries.document_languages: 3,
    queries.document_quality: 3,
    queries.document_licenses: 3,
    queries.near_duplicate_groups: 3,
    queries.page_verdicts: 3,
    queries.token_round_trip: 3,
    queries.nearest_embeddings: 0,
    queries.benchmark_overlap: 3,
    queries.document_token_counts: 3,
    queries.document_shards: 3,
    corpus_pipeline.run: 0,
}


@pytest.fixture(scope="module", params=[0, 3])
def blank_tables(request, tmp_path_factory) -> tuple[str, int]:
    data_dir = tmp_path_factory.mktemp("blank")
    n_rows = request.param
    for name in TABLES:
        key_field, *value_fields = pq.read_schema(
            f"{data_folder('sf0.001')}/{name}.parquet"
        )
        columns = {
            key_field.name: pa.array(range(0, -100 * n_rows, -100), key_field.type)
        }
        columns |= {field.name: pa.nulls(n_rows, field.type) for field in value_fields}
        columns |= {
            col_name: pa.repeat(col_name, n_rows) for col_name in CONFLICTING_COLUMNS
        }
        pq.write_table(pa.table(columns), data_dir / f"{name}.parquet")
    return str(data_dir), n_rows


@pytest.mark.parametrize("query", list(QUERIES))
def test_query_returns_expected_row_count_and_unique_columns(
    spark, blank_tables, query
):
    data_dir, n_rows = blank_tables
    result = query(spark, data_dir).toArrow()
    assert len(result) == min(n_rows, QUERIES[query])
    assert len(set(result.column_names)) == result.num_columns
