"""Tests for license scanning against brute-force matching of every template in every window."""

import math
import random

import pyarrow.parquet as pq
import pytest
import regex

from shelfcast.llm import licenses, queries
from shelfcast.llm.license_templates import (
    BSD_THIRD_CLAUSE,
    BSD_TWO_CLAUSES,
    TEMPLATES,
    LicenseTemplate,
)
from shelfcast.llm.licenses import scan_licenses, build_template_table
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    make_text_df,
    prose,
    runs_python,
    add_extra_columns,
)
from tests.support import data_folder, rows_of

NOTICES = {
    "All rights reserved.": "All-Rights-Reserved",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Released under the MIT License.": "MIT",
}


def shingles(text: str) -> list[tuple]:
    words = regex.findall(r"[\p{L}\p{N}]+", text.lower())
    return list(zip(words, words[1:], words[2:]))


def best_containment(text: str, template: str) -> float:
    text_shingles = shingles(text)
    template_shingles = shingles(template)
    stride = 2 ** math.ceil(math.log2(1.25 * len(template_shingles)))
    windows = (
        set(text_shingles[start : start + 2 * stride])
        for start in range(0, len(text_shingles), stride)
    )
    return max(len(window & set(template_shingles)) for window in windows) / len(
        set(template_shingles)
    )


def test_edited_copies_match_brute_force_at_every_offset(spark):
    # The templates are synthetic, and each copy has a few words replaced, deleted or inserted.
    templates = [
        LicenseTemplate(f"L{n}", "permissive", prose(n, n, "hill"))
        for n in (3, 7, 20, 45, 110)
    ]
    rng, texts = random.Random(0), []
    for offset in range(300):
        words = templates[offset % 5].text.split()
        for _ in range(rng.randint(0, 1 + len(words) // 10)):
            position = rng.randrange(len(words))
            words[position : position + rng.randint(0, 1)] = ["edit"] * rng.randint(
                0, 1
            )
        texts.append(
            f"{prose(offset, offset)} {' '.join(words)} {prose(30, offset, 'hill')}"
        )
    expected = {
        (doc_id, template.license): containment
        for doc_id, text in enumerate(texts)
        for template in templates
        if (containment := best_containment(text, template.text)) >= 0.8
    }
    actual = {
        (row["doc_id"], match["license"]): match["containment"]
        for row in collect_sorted(scan_licenses(documents(spark, texts), templates))
        for match in row["matches"]
    }
    assert actual == pytest.approx(expected)
    assert 100 < len(expected) < 300 and min(expected.values()) < 0.83


def test_lsh_bands_bound_miss_probability_at_minimum_similarity(spark):
    for row in build_template_table(spark, miss_probability=1e-6).collect():
        similarity = row.needed / (2 * row.stride + len(row.shingles) - row.needed)
        assert (1 - similarity**2) ** row.n_bands <= 1e-6


def test_each_template_matches_only_its_own_license(spark):
    texts = [
        f"{prose(n, n)}\n{template.text.upper()}\n{prose(9, n)}"
        for n, template in enumerate(TEMPLATES)
    ]
    actual = collect_sorted(scan_licenses(documents(spark, texts)))
    assert [row["licenses"] for row in actual] == [
        [template.license] for template in TEMPLATES
    ]
    assert [row["matches"][0]["first_word"] for row in actual] == list(
        range(len(TEMPLATES))
    )


def test_detects_adjacent_notices_and_reports_strictest_terms(spark):
    texts = [
        "\n".join(NOTICES),
        f"{BSD_TWO_CLAUSES}{BSD_THIRD_CLAUSE} Licensed under CC BY-SA 4.0",
    ]
    assert rows_of(
        scan_licenses(documents(spark, texts)), "doc_id", "licenses", "terms"
    ) == [
        (0, list(NOTICES.values()), "reserved"),
        (1, ["BSD-3-Clause", "CC-BY-SA-4.0"], "copyleft"),
    ]


def test_scattered_shingles_do_not_match(spark):
    text = f" {prose(100, 0)} ".join(
        ["released under the", "under the mit", "the mit license"]
    )
    assert rows_of(scan_licenses(documents(spark, [text])), "licenses") == [([],)]


def test_handles_edge_case_rows(spark):
    notice = "Released under the MIT License."
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, f"{LONG_TEXT} {notice}"),
        (21, f"{notice} " * 500),
    ]
    docs = make_text_df(spark, [*rows, (22, notice), (22, notice), (None, notice)])
    actual = collect_sorted(
        scan_licenses(add_extra_columns(docs, "doc", "words", "matches", "window"))
    )
    assert [(row["licenses"], row["terms"]) for row in actual] == (
        [([], None)] * len(EDGE_CASE_TEXTS) + [(["MIT"], "permissive")] * 5
    )
    spans = [(m["first_word"], m["end_word"]) for row in actual for m in row["matches"]]
    assert spans == [(200_000, 200_005)] + [(0, 5)] * 4
    assert scan_licenses(documents(spark, [])).count() == 0


def test_rejects_template_shorter_than_one_shingle(spark):
    with pytest.raises(ValueError, match="fewer than 3 words"):
        scan_licenses(
            documents(spark, []), [LicenseTemplate("Short", "permissive", "Free use")]
        )


def test_scan_uses_no_python_udfs(spark, monkeypatch):
    captured_dfs = []
    original_materialize = licenses.materialize
    monkeypatch.setattr(
        licenses,
        "materialize",
        lambda df: captured_dfs.append(df) or original_materialize(df),
    )
    captured_dfs.append(scan_licenses(documents(spark, list(NOTICES))))
    assert len(captured_dfs) > 2 and not any(map(runs_python, captured_dfs))


def test_detects_all_verbatim_notices_in_corpus(spark):
    data_dir = data_folder("sf0.01")
    texts = (
        pq.read_table(f"{data_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    actual = collect_sorted(queries.document_licenses(spark, data_dir))
    for text, row in zip(texts, actual, strict=True):
        verbatim_licenses = {name for notice, name in NOTICES.items() if notice in text}
        assert verbatim_licenses <= set(row["licenses"].split(","))
        assert not row["n_licenses"] or regex.search("(?i)licen|reserved", text)
    assert sum(row["n_licenses"] for row in actual) > 10
