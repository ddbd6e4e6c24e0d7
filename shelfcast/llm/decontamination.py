"""Detect benchmark contamination in a corpus with an Aho-Corasick automaton.

A window is 13 consecutive words of a benchmark question or answer, or the whole item if shorter.
When an item is split into 7-word blocks, every window contains a complete block, so the automaton
indexes each item once as blocks rather than 13 times as overlapping windows. Each text is scanned
once, and the context around a matched block determines exactly which windows match.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import cached_property, reduce
from itertools import takewhile
from operator import eq

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.values import as_column
from shelfcast.llm.kernels import apply_kernel, whole_text
from shelfcast.operators.joins import join_lookup
from shelfcast.sources.scratch import materialize

WINDOW_WORDS = 13
# A document is contaminated if it has at least one matched word per this many words.
WORDS_PER_HIT = 20
# An automaton uses about 60 bytes of worker memory per byte of benchmark items.
AUTOMATON_BYTES = 4 * 2**20

# A word is a sequence of ASCII letters, digits and non-ASCII characters.
WORD = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
NORMALISATION_TABLE = bytes(
    b if WORD.match(chr(b)) else ord(" ") for b in range(256)
).lower()
SPAN_SCHEMA = "struct<first_word: int, end_word: int, start: int, end: int>"
MATCHES_SCHEMA = f"n_words long, spans array<{SPAN_SCHEMA}>, item_ids array<string>"

Item = tuple[str | None, str]


class WindowMatcher:
    """Match benchmark windows. Only items are serialised; each worker builds the automaton once."""

    def __init__(self, items: Sequence[Item], window_words: int = WINDOW_WORDS):
        self.items = items
        self.window_words = window_words

    def scan(self, text: str) -> tuple[int, list[tuple], list[str]]:
        """Return the text's word count, matched spans and matching item IDs."""
        words = _split_words(text)
        word_ranges = []
        item_ids = set()
        line = _join_with_spaces(words)
        n_spaces = 0
        prev_pos = 0
        for pos, (length, contexts) in (
            self._automaton.iter(line) if self._automaton else ()
        ):
            n_spaces = n_spaces + line.count(" ", prev_pos, pos)
            prev_pos = pos
            start, end = n_spaces - length, n_spaces
            before, after = self._around(words, start, end)
            for (item_before, item_after, min_context_words), ids in contexts.items():
                n_before = _common_prefix_length(before, item_before)
                n_after = _common_prefix_length(after, item_after)
                if n_before + n_after >= min_context_words:
                    word_ranges.append((start - n_before, end + n_after))
                    item_ids |= ids
        return len(words), _spans(text, word_ranges), sorted(item_ids - {None})

    def scan_all(self, texts: pa.Array) -> list[tuple]:
        """Apply :meth:`scan` to each text and return the results as three columns."""
        return list(zip(*map(self.scan, texts.to_pylist())))

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        """Build the automaton, mapping each block to its length and its context in each item."""
        blocks = defaultdict(lambda: defaultdict(set))
        for item_id, text in self.items:
            words = _split_words(text)
            window_size = min(self.window_words, len(words))
            length = (
                (window_size + 1) // 2
                if len(words) > window_size
                else max(window_size, 1)
            )
            for start in range(0, len(words) - length + 1, length):
                context = (
                    *self._around(words, start, start + length),
                    window_size - length,
                )
                blocks[_join_with_spaces(words[start : start + length])][context].add(
                    item_id
                )
        automaton = ahocorasick.Automaton()
        for block, contexts in blocks.items():
            automaton.add_word(block, (block.count(" ") - 1, contexts))
        automaton.make_automaton()
        return automaton

    def _around(self, words: list[bytes], start: int, end: int) -> tuple[tuple, tuple]:
        """Return up to half a window of context words on each side of a block, nearest first."""
        size = self.window_words // 2
        return tuple(words[max(start - size, 0) : start][::-1]), tuple(
            words[end : end + size]
        )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    words_per_hit: int = WORDS_PER_HIT,
    automaton_bytes: int = AUTOMATON_BYTES,
    *,
    text: str = "text",
    item_key: str = "item_id",
    item_texts: Sequence[str] = ("text",),
) -> DataFrame:
    """Append ``n_words``, ``spans``, ``item_ids``, ``n_hit`` and ``contaminated``.

    ``item_texts`` names the benchmark's text columns, such as question and answer. Matching ignores
    ASCII case and punctuation. A word is a hit if it falls in any matched window. Each span covers
    consecutive hits, as zero-based word offsets ``[first_word, end_word)`` and character offsets
    ``[start, end)`` into the original text. ``item_ids`` are distinct and sorted as strings.

    Null and empty texts in either input have no words, and an empty benchmark matches nothing.
    Duplicate item IDs are reported once; items with a null ID match but are not listed. Texts are
    never truncated, and rows are processed independently. Output columns overwrite existing columns
    of the same name, and an empty input returns an empty result.

    A benchmark of up to ``automaton_bytes`` needs one pass and no shuffle. A larger one is split
    into batches; each additional batch needs another pass, and only its hits are stored and joined.
    """
    matchers = (
        WindowMatcher(items, window_words)
        for items in _batch_benchmark_items(
            benchmark, item_key, item_texts, automaton_bytes
        )
    )
    scanned_df = apply_kernel(
        docs, whole_text(text), next(matchers).scan_all, MATCHES_SCHEMA
    )
    if extra_hit_dfs := [
        _find_hits_by_text(docs, text, matcher) for matcher in matchers
    ]:
        scanned_df = _add_hits(scanned_df, text, reduce(DataFrame.union, extra_hit_dfs))
    span_lengths = F.transform("spans", lambda span: span.end_word - span.first_word)
    n_hit = F.col("n_hit")
    return scanned_df.withColumn(
        "n_hit",
        F.aggregate(span_lengths, F.lit(0).cast("long"), lambda acc, n: acc + n),
    ).withColumn(
        "contaminated", (n_hit > 0) & (words_per_hit * n_hit >= F.col("n_words"))
    )


def _batch_benchmark_items(
    benchmark: DataFrame, key_col: str, text_cols: Sequence[str], max_bytes: int
) -> Iterator[list[Item]]:
    """Yield one or more batches of up to ``max_bytes``. An oversized item gets its own batch."""
    exploded_text = F.explode(F.array(*map(whole_text, text_cols)))
    items_df = benchmark.select(as_column(key_col).cast("string"), exploded_text)
    batch, batch_bytes = [], 0
    for item_id, text in items_df.toLocalIterator():
        item_bytes = len(f"{item_id} {text}".encode())
        if batch and batch_bytes + item_bytes > max_bytes:
            yield batch
            batch, batch_bytes = [], 0
        batch.append((item_id, text))
        batch_bytes += item_bytes
    yield batch


def _find_hits_by_text(
    docs: DataFrame, text_col: str, matcher: WindowMatcher
) -> DataFrame:
    scanned_df = apply_kernel(
        docs, whole_text(text_col), matcher.scan_all, MATCHES_SCHEMA
    )
    return materialize(
        scanned_df.filter(F.size("spans") > 0).select(
            _text_digest(text_col), "spans", "item_ids"
        )
    )


def _add_hits(scanned_df: DataFrame, text_col: str, hits_df: DataFrame) -> DataFrame:
    agg_exprs = (
        F.flatten(F.collect_set(name)).alias(name) for name in ("spans", "item_ids")
    )
    keyed_df = scanned_df.select(_text_digest(text_col), F.struct("*").alias("row"))
    joined_df = join_lookup(
        keyed_df, hits_df.groupBy("digest").agg(*agg_exprs), ["digest"], "left"
    )
    spans, item_ids = (
        F.array_sort(F.array_union(f"row.{name}", F.coalesce(name, F.array())))
        for name in ("spans", "item_ids")
    )

    def merge_span(acc: Column, span: Column) -> Column:
        last = F.try_element_at(acc, F.lit(-1))
        extended = last.withField("end_word", F.greatest(last.end_word, span.end_word))
        extended = extended.withField("end", F.greatest(last.end, span.end))
        updated_spans = F.array_append(F.slice(acc, 1, F.size(acc) - 1), extended)
        can_merge = span.first_word <= last.end_word
        return F.when(can_merge, updated_spans).otherwise(F.array_append(acc, span))

    merged_spans = F.aggregate(
        spans, F.array().cast(f"array<{SPAN_SCHEMA}>"), merge_span
    )
    row = F.col("row").withField("spans", merged_spans).withField("item_ids", item_ids)
    return joined_df.select(row.alias("row")).select("row.*")


def _text_digest(text_col: str) -> Column:
    return F.sha2(whole_text(text_col), 256).alias("digest")


def _split_words(text: str) -> list[bytes]:
    return text.encode().translate(NORMALISATION_TABLE).split()


def _join_with_spaces(words: Sequence[bytes]) -> str:
    """Join and pad words with spaces so only whole words match, using one character per byte."""
    return f" {b' '.join(words).decode('latin-1')} "


def _common_prefix_length(left: tuple, right: tuple) -> int:
    return sum(takewhile(bool, map(eq, left, right)))


def _spans(text: str, word_ranges: list[tuple[int, int]]) -> list[tuple]:
    merged: list[list[int]] = []
    for start, end in sorted(word_ranges):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    boundary_indices = {index for start, end in merged for index in (start, end - 1)}
    words = zip(range(max(boundary_indices, default=-1) + 1), WORD.finditer(text))
    char_offsets = {
        index: word.span() for index, word in words if index in boundary_indices
    }
    return [
        (start, end, char_offsets[start][0], char_offsets[end - 1][1])
        for start, end in merged
    ]
