"""Tests for unigram token counts against exhaustive segmentation and the tokenizers library."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer, models

from shelfcast.llm import queries, token_counts
from shelfcast.llm.token_counts import (
    UnigramCounter,
    count_tokens,
    load_pieces,
    token_totals,
)
from shelfcast.llm.trie import Trie
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    make_text_df,
    add_extra_columns,
)
from tests.support import count_plan_operators, data_folder, rows_of

# Synthetic vocabulary with ties: "ab" scores the same as "a" + "b", and "c" appears only in "bca".
TOY_PIECES = {
    "▁": -3,
    "▁▁": -4,
    "a": -1,
    "b": -1,
    "ab": -2,
    "▁a": -2.5,
    "bab": -1.5,
    "bca": -9,
}


@pytest.fixture(scope="module")
def pieces():
    return load_pieces()


@pytest.fixture(scope="module")
def library_count(pieces):
    min_score = min(pieces.values())
    fallbacks = [
        ("<unk>", min_score),
        *((f"<0x{value:02X}>", min_score) for value in range(256)),
    ]
    tokenizer = Tokenizer(
        models.Unigram([*fallbacks, *pieces.items()], 0, byte_fallback=True)
    )
    return lambda text: (
        len(tokenizer.encode(f" {text}".replace(" ", "▁")).ids) if text else 0
    )


def enumerate_segmentations(text: str):
    """Yield (score, negated token count) for every segmentation of the text."""
    if not text:
        yield 0, 0
    for prefix in (text[:end] for end in range(1, len(text) + 1)):
        if prefix in TOY_PIECES or len(prefix) == 1:
            score, n = (
                (TOY_PIECES[prefix], 1)
                if prefix in TOY_PIECES
                else (-19, len(prefix.encode()))
            )
            yield from (
                (score + s, count - n)
                for s, count in enumerate_segmentations(text[len(prefix) :])
            )


@pytest.mark.parametrize(
    "wide_levels, trie_characters", [(64, 999), (3, 999), (64, 1), (3, 4)]
)
def test_selects_highest_scoring_segmentation_then_fewest_tokens(
    monkeypatch, wide_levels, trie_characters
):
    monkeypatch.setattr(token_counts, "WIDE_LEVELS", wide_levels)
    monkeypatch.setattr(token_counts, "TRIE_CHARACTERS", trie_characters)
    rng = random.Random(0)
    counter = UnigramCounter(TOY_PIECES)
    for _ in range(30):
        texts = [
            "".join(rng.choices("aaabbbc  é▁", k=rng.randint(1, 14))) for _ in range(10)
        ]
        n_tokens, _, scores = counter.count(pa.array(texts))
        expected = [
            max(enumerate_segmentations(f" {text}".replace(" ", "▁"))) for text in texts
        ]
        assert list(zip(scores, -n_tokens)) == expected


def test_trie_size_is_bounded_for_long_texts_and_words(
    monkeypatch, pieces, library_count
):
    counter = UnigramCounter(pieces)
    trie_sizes = []
    build_trie = Trie.of

    def build_and_record_size(words: pa.Array) -> Trie:
        trie_sizes.append(len((trie := build_trie(words)).parent))
        return trie

    monkeypatch.setattr(token_counts, "TRIE_CHARACTERS", 1000)
    monkeypatch.setattr(Trie, "of", build_and_record_size)
    texts = [
        LONG_TEXT[:50_000],
        LONG_TEXT[:50_000].replace(" ", ""),
        "日本語の文🙂" * 3000,
    ]
    assert counter.count(pa.array(texts))[0].tolist() == list(map(library_count, texts))
    assert max(trie_sizes) <= 2000


def test_trie_stores_shared_prefixes_once():
    words = ["abba", "é", "ab", "abab", "b"]
    trie, prefixes = Trie.of(pa.array(words)), [""]
    for parent, code_point in zip(trie.parent[1:], trie.point[1:]):
        prefixes.append(prefixes[parent] + chr(code_point))
    assert prefixes == ["", "a", "b", "é", "ab", "aba", "abb", "abab", "abba"]
    assert [prefixes[node] for node in trie.terminal] == words


def test_rejects_piece_spanning_pretokens():
    with pytest.raises(ValueError, match="spans two"):
        UnigramCounter({"of▁the": -1.0})


def test_counts_tokens_in_edge_case_and_long_texts(spark, pieces, library_count):
    texts = [*EDGE_CASE_TEXTS, LONG_TEXT, "ab" * 20_000, " " * 999, "x ", " y"]
    docs = make_text_df(spark, [*enumerate(texts), (None, "twice"), (None, "twice")])
    counts_df = count_tokens(add_extra_columns(docs, "n_tokens", "source"), pieces)
    assert count_plan_operators(counts_df, "Exchange") == 0
    expected = list(map(library_count, [*texts, "twice", "twice"]))
    assert [row["n_tokens"] for row in collect_sorted(counts_df)] == expected
    totals = rows_of(
        token_totals(counts_df, ["source"]), "source", "n_documents", "n_tokens"
    )
    assert totals == [("source", len(expected), sum(expected))]


def test_empty_table_and_empty_texts_have_zero_tokens(spark, pieces):
    assert rows_of(token_totals(count_tokens(documents(spark, [""]), pieces))) == [
        (1, 0, 0)
    ]
    assert rows_of(token_totals(count_tokens(documents(spark, []), pieces))) == [
        (0, 0, 0)
    ]


def test_corpus_counts_match_tokenizers_library(spark, library_count):
    data_dir = data_folder("sf0.001")
    texts = (
        pq.read_table(f"{data_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    actual = collect_sorted(queries.document_token_counts(spark, data_dir))
    assert [row["n_tokens"] for row in actual] == list(map(library_count, texts))
