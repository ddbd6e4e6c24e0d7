"""Tests for byte-level BPE against the pre-tokenization regex and tiktoken."""

import hashlib
import sys
from itertools import product

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfcast.llm import byte_bpe, queries
from shelfcast.llm.byte_bpe import Ranks, decode, encode, token_bytes
from shelfcast.llm.kernels import slice_buffer, utf8_buffer
from shelfcast.llm.pretokens import find_pretoken_bounds
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    make_text_df,
    add_extra_columns,
)
from tests.support import count_plan_operators, data_folder, rows_of, make_df

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="module")
def ranks():
    return Ranks.load()


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding(
        "own", pat_str=PATTERN, mergeable_ranks=ranks.ranks, special_tokens={}
    )


def test_pretokenization_matches_regex_on_all_short_strings():
    texts = [
        "".join(chars) for n in range(6) for chars in product("'srel1. \n", repeat=n)
    ]
    data, text_bounds = utf8_buffer(pa.array(texts))
    actual = (
        slice_buffer(data, find_pretoken_bounds(data, text_bounds))
        .cast(pa.large_string())
        .to_pylist()
    )
    assert actual == [
        pretoken for text in texts for pretoken in regex.findall(PATTERN, text)
    ]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.text() | st.text("'stmdrvel aA1² \t\n\u00a0\u3000\x1c\x85.é漢🙂"), min_size=1
    )
)
def test_token_ids_match_tiktoken_on_arbitrary_texts(ranks, library, texts):
    assert ranks.encode(pa.array(texts))[0].to_pylist() == list(
        map(library.encode_ordinary, texts)
    )


@pytest.mark.parametrize("short_bytes", [0, 10**6])
def test_each_merge_strategy_matches_tiktoken(ranks, library, monkeypatch, short_bytes):
    monkeypatch.setattr(byte_bpe, "SHORT_BYTES", short_bytes)
    monkeypatch.setattr(byte_bpe, "CACHE_BYTES", 0)
    uncached_ranks = Ranks(ranks.ranks)
    for text in (LONG_TEXT[:9000], "a" * 999, "", "日本語" * 99, LONG_TEXT[:9000]):
        assert uncached_ranks.encode(pa.array([text]))[0].to_pylist() == [
            library.encode_ordinary(text)
        ]


def test_unicode_code_points_round_trip_and_match_tiktoken(ranks, library):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x20000),
        *range(0x20000, sys.maxunicode + 1, 97),
    ]
    text = "".join(f"{chr(code_point)}'s " for code_point in code_points)
    ids = ranks.encode(pa.array([text]))[0]
    assert ids[0].values.to_pylist() == library.encode_ordinary(text)
    assert ranks.decode(ids)[0].to_pylist() == [text.encode()]


def test_edge_case_and_long_texts_round_trip_with_correct_offsets(
    spark, ranks, library
):
    texts = [
        *EDGE_CASE_TEXTS,
        LONG_TEXT,
        "ab" * 30_000,
        " " * 5000 + "x",
        "<|endoftext|>",
    ]
    docs = make_text_df(spark, [*enumerate(texts), (None, "twice"), (None, "twice")])
    docs = add_extra_columns(docs, "token_ids", "decoded", "ids")
    assert count_plan_operators(decode(encode(docs, ranks), ranks), "Exchange") == 0
    actual = collect_sorted(decode(encode(docs, ranks), ranks))
    assert len(actual) == len(texts) + 2
    for row in actual:
        data, offsets = (row["text"] or "").encode(), row["token_offsets"]
        assert row["token_ids"] == library.encode_ordinary(row["text"] or "")
        assert row["decoded"] == data and row["ids"] == "ids"
        tokens = [data[start:end] for start, end in zip(offsets, [*offsets[1:], None])]
        assert tokens == library.decode_tokens_bytes(row["token_ids"])


def test_token_bytes_slices_token_ranges_by_offset(spark, ranks):
    encoded_df = encode(documents(spark, ["Hello wide world"]), ranks)
    slice_cols = [
        token_bytes(*map(F.lit, bounds)) for bounds in ((0, 1), (1, 9), (2, 2), (7, 9))
    ]
    assert list(encoded_df.select(*slice_cols).first()) == [
        b"Hello",
        b" wide world",
        b"",
        b"",
    ]


def test_unknown_ids_decode_to_null(spark, ranks):
    id_lists = [[64], [], None, [64, None], [-1], [10**6]]
    decoded_df = decode(
        make_df(spark, list(enumerate(id_lists)), "doc_id int, token_ids array<int>"),
        ranks,
    )
    assert [row["decoded"] for row in collect_sorted(decoded_df)] == [
        b"a",
        b"",
        None,
        None,
        None,
        None,
    ]


def test_invalid_utf8_decodes_to_replacement_character(spark, ranks):
    # The text is intentionally invalid UTF-8.
    docs = spark.range(1).select(F.expr("CAST(X'61FF62' AS STRING) AS text"))
    assert rows_of(decode(encode(docs, ranks), ranks), "decoded") == [
        ("a\ufffdb".encode(),)
    ]
    assert decode(encode(documents(spark, []), ranks), ranks).count() == 0


def test_corpus_digests_match_tiktoken(spark, library):
    data_dir = data_folder("sf0.001")
    texts = (
        pq.read_table(f"{data_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    for text, row in zip(
        texts, collect_sorted(queries.token_round_trip(spark, data_dir)), strict=True
    ):
        ids = library.encode_ordinary(text)
        assert row["n_tokens"] == len(ids)
        assert (
            row["ids_sha256"]
            == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        )
        assert row["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()
