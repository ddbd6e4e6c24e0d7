"""Detect licence notices with MinHash LSH over sliding windows, using only Spark built-ins.

Each template has a stride: the smallest power of two at least 25% above its length. Texts are split
into windows two strides long that overlap by one, so any occurrence up to a stride long is fully
contained in some window. A window's LSH bands retrieve candidate templates, which are verified by
counting the template's shingles in the window.

Shingles that appear in no template cannot affect containment, so they are dropped before window
signatures are computed. This loses no matches, increases similarity to the correct template, and
keeps nearly all of the text out of the shuffle.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.functions.arrays import evaluate_once
from shelfcast.functions.values import as_column
from shelfcast.llm.license_templates import (
    TEMPLATES,
    LICENSE_CATEGORIES,
    LicenseTemplate,
)
from shelfcast.operators.joins import join_lookup
from shelfcast.sources.scratch import Checkpoints, materialize

WORD = r"[\p{L}\p{N}]+"
# The shortest notice, "all rights reserved", has three words.
SHINGLE_WORDS = 3
MIN_CONTAINMENT = 0.8
MISS_PROBABILITY = 1e-6
HASHES_PER_BAND = 2
ROOM_FOR_INSERTIONS = 1.25


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_containment: float = MIN_CONTAINMENT,
    miss_probability: float = MISS_PROBABILITY,
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's key, ``licenses``, their most restrictive ``terms``, and ``matches``.

    A template matches when a window contains at least ``min_containment`` of its shingles, ignoring
    case and punctuation. The LSH false negative rate is at most ``miss_probability``. A match has a
    ``license``, ``terms``, ``containment`` and a zero-based word range ``[first_word, end_word)``.
    When several templates match the same passage, the best is kept, including ties. When a template
    occurs more than once, only its best match is reported.

    Null and empty texts have no licences and null terms. Aggregation groups do not grow with text
    length. Rows sharing a key, including null, are treated as one document and all get its result.
    Other columns are ignored, and an empty input returns an empty result.
    """
    if not 0 < min_containment <= 1 or not 0 < miss_probability < 1:
        raise ValueError(
            "min_containment and miss_probability must lie between 0 and 1"
        )
    rows = docs.select(
        as_column(key).alias("doc"), as_column(text).cast("string").alias("text")
    )
    with Checkpoints() as checkpoints:
        templates_df = build_template_table(
            docs.sparkSession, templates, min_containment, miss_probability
        )
        windows = materialize(_build_windows(rows, templates_df))
        matches_df = materialize(
            _select_best_matches(
                _verify_candidates(
                    _find_candidate_pairs(windows, templates_df), windows, templates_df
                )
            )
        )
        checkpoints.retain_only(matches_df)

    matches = F.coalesce("matches", F.array())
    categories = F.lit(list(LICENSE_CATEGORIES))
    category_ranks = F.transform(
        matches, lambda match: F.array_position(categories, match.terms)
    )
    return rows.join(
        matches_df.hint("merge"), F.expr("doc <=> found_in"), "left"
    ).select(
        F.col("doc").alias(key),
        F.array_sort(F.array_distinct(matches.getField("license"))).alias("licenses"),
        F.get(categories, (F.array_max(category_ranks) - 1).cast("int")).alias("terms"),
        matches.alias("matches"),
    )


def build_template_table(
    spark: SparkSession,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_containment: float = MIN_CONTAINMENT,
    miss_probability: float = MISS_PROBABILITY,
) -> DataFrame:
    """Build the template table with ``shingles``, the count ``needed``, ``stride`` and ``n_bands``.

    A matching window shares ``needed`` of a template's ``n`` shingles and has at most ``2 stride``
    shingles, so their Jaccard similarity is at least ``J = needed / (2 stride + n - needed)``.
    The probability that all ``b`` bands of ``r`` hashes differ is then at most ``(1 - J^r)^b``.
    Each stride uses the fewest bands that keep this within ``miss_probability``.
    """
    if not templates or any(
        template.terms not in LICENSE_CATEGORIES for template in templates
    ):
        raise ValueError(
            f"give at least one template, each with terms among {', '.join(LICENSE_CATEGORIES)}"
        )
    names = ("template", *LicenseTemplate._fields)
    structs = [
        F.struct(
            *(
                F.lit(value).alias(name)
                for name, value in zip(names, (index, *template))
            )
        )
        for index, template in enumerate(dict.fromkeys(templates))
    ]
    tokenised_df = _with_words(
        spark.range(1, numPartitions=1).select(F.inline(F.array(*structs)))
    )
    if too_short := tokenised_df.filter(F.size("words") < SHINGLE_WORDS).first():
        raise ValueError(
            f"a template of {too_short.license} has fewer than {SHINGLE_WORDS} words"
        )

    length = F.size("words") - (SHINGLE_WORDS - 1)
    n = F.size("shingles")
    min_jaccard = F.col("needed") / (2 * F.col("stride") + n - F.col("needed"))
    n_bands = F.ceil(
        math.log(miss_probability) / F.log1p(-(min_jaccard**HASHES_PER_BAND))
    )
    return materialize(
        tokenised_df.withColumn(
            "shingles", F.array_distinct(F.transform(_word_ngrams(), _ngram_to_shingle))
        )
        .withColumn(
            "stride", (2 ** F.ceil(F.log2(ROOM_FOR_INSERTIONS * length))).cast("int")
        )
        .withColumn("needed", F.ceil(F.round(min_containment * n, 9)))
        .withColumn("n_bands", F.max(n_bands).over(Window.partitionBy("stride")))
        .drop("text", "words")
    )


def _with_words(df: DataFrame) -> DataFrame:
    words = F.regexp_extract_all(F.lower("text"), F.lit(WORD), 0)
    return df.select("*", evaluate_once(words).alias("words"))


def _word_ngrams() -> Column:
    """Return one struct per word n-gram. Unlike a lambda, this supports JVM code generation."""
    n_ngrams = F.greatest(F.size("words") - (SHINGLE_WORDS - 1), F.lit(0))
    return F.arrays_zip(
        *(F.slice("words", i + 1, n_ngrams) for i in range(SHINGLE_WORDS))
    )


def _ngram_to_shingle(run: Column) -> Column:
    return F.concat_ws(" ", *(run[str(i)] for i in range(SHINGLE_WORDS)))


def _build_windows(rows: DataFrame, templates_df: DataFrame) -> DataFrame:
    """Return the windows with enough template shingles to match, including shingle positions."""
    min_needed = F.min("needed").over(Window.partitionBy("stride")).alias("fewest")
    vocabulary = (
        templates_df.select(
            "shingles", F.struct("stride", "n_bands", min_needed).alias("scale")
        )
        .select(F.explode("shingles").alias("shingle"), "scale")
        .groupBy("shingle")
        .agg(F.collect_set("scale").alias("scales"))
    )
    ngrams = _with_words(rows).select(
        "doc", F.posexplode(_word_ngrams()).alias("at", "run")
    )
    shingles = ngrams.select(
        "doc", "at", _ngram_to_shingle(F.col("run")).alias("shingle")
    )
    last_window = F.expr("at DIV stride")
    return (
        join_lookup(shingles, vocabulary, ["shingle"])
        .select("doc", "at", "shingle", F.inline("scales"))
        .withColumn(
            "window",
            F.explode(F.sequence(F.greatest(last_window - 1, F.lit(0)), last_window)),
        )
        .groupBy("doc", "stride", "window", "n_bands", "fewest")
        .agg(F.collect_set(F.struct("at", "shingle")).alias("places"))
        .withColumn("shingles", F.array_distinct("places.shingle"))
        .filter(F.size("shingles") >= F.col("fewest"))
    )


def _lsh_bands() -> Column:
    """Explode the MinHash signature of ``shingles`` into bands, each hashed with the stride."""

    def minhash(band: Column, row: int) -> Column:
        return F.array_min(
            F.transform("shingles", lambda s: F.xxhash64(band, F.lit(row), s))
        )

    def hash_band(band: Column) -> Column:
        return F.xxhash64(
            "stride", band, *(minhash(band, row) for row in range(HASHES_PER_BAND))
        )

    return F.explode(F.transform(F.sequence(F.lit(1), "n_bands"), hash_band)).alias(
        "band"
    )


def _find_candidate_pairs(windows: DataFrame, templates_df: DataFrame) -> DataFrame:
    """Return the (window, template) pairs that collide in at least one LSH band."""
    index = templates_df.select("template", _lsh_bands()).groupBy("band")
    index = index.agg(F.collect_set("template").alias("templates"))
    collisions = join_lookup(
        windows.select("doc", "stride", "window", _lsh_bands()), index, ["band"]
    )
    return collisions.select(
        _window_key(), F.explode("templates").alias("template")
    ).distinct()


def _verify_candidates(
    candidates: DataFrame, windows: DataFrame, templates_df: DataFrame
) -> DataFrame:
    """Return the candidates that meet the containment threshold, with matched shingle positions."""
    lookup_df = templates_df.drop("stride", "n_bands").withColumnRenamed(
        "shingles", "own"
    )
    window_shingles = windows.select(_window_key(), "doc", "places", "shingles").hint(
        "merge"
    )
    pairs_df = join_lookup(
        candidates.join(window_shingles, "window_key"), lookup_df, ["template"]
    )
    n_shared = F.size(F.array_intersect("own", "shingles"))
    matches_df = _add_match_positions(pairs_df.filter(n_shared >= F.col("needed")))
    span_width = F.array_max("positions") - F.array_min("positions")
    return matches_df.select(
        "doc",
        "template",
        "license",
        "terms",
        "positions",
        (n_shared / F.size("own")).alias("containment"),
        # Rank by matched minus missing shingles, so a longer template wins only if its extra text
        # is present. Break ties by width, penalising matches that extend into an adjacent notice.
        F.struct(2 * n_shared - F.size("own"), -span_width).alias("fit"),
    )


def _add_match_positions(matches_df: DataFrame) -> DataFrame:
    """Add ``positions``: for each matched shingle, the occurrence closest to the median shift."""

    def add_shift(entry: Column) -> Column:
        return entry.withField(
            "shift", entry.at - F.array_position("own", entry.shingle)
        )

    def find_best_position(shingle: Column) -> Column:
        occurrences = F.filter("found", lambda entry: entry.shingle == shingle)
        deviations = F.transform(
            occurrences,
            lambda p: F.struct(F.abs(p.shift - F.col("usual")), p.at.alias("at")),
        )
        return F.array_min(deviations).at

    hits = F.transform(
        F.filter("places", lambda p: F.array_contains("own", p.shingle)), add_shift
    )
    median_shift = F.array_sort("found.shift")[F.expr("(size(found) - 1) DIV 2")]
    return (
        matches_df.withColumn("found", evaluate_once(hits))
        .withColumn("usual", evaluate_once(median_shift))
        .withColumn(
            "positions",
            F.transform(F.array_distinct("found.shingle"), find_best_position),
        )
    )


def _select_best_matches(verified_df: DataFrame) -> DataFrame:
    """Keep the best match per document and template, unless a better match overlaps most of it."""
    match_struct = F.struct("license", "terms", "containment", "fit", "positions")
    doc_matches_df = (
        verified_df.groupBy("doc", "template")
        .agg(
            F.max_by(match_struct, F.struct("fit", -F.array_min("positions"))).alias(
                "match"
            )
        )
        .groupBy("doc")
        .agg(F.collect_list("match").alias("claims"))
    )

    def is_unsuppressed(match: Column) -> Column:
        def suppresses_match(other: Column) -> Column:
            overlap = F.size(F.array_intersect(other.positions, match.positions))
            return (other.fit > match.fit) & (2 * overlap > F.size(match.positions))

        return ~F.exists("claims", suppresses_match)

    def format_match(match: Column) -> Column:
        return F.struct(
            F.array_min(match.positions).alias("first_word"),
            (F.array_max(match.positions) + SHINGLE_WORDS).alias("end_word"),
            *(match[name].alias(name) for name in ("license", "terms", "containment")),
        )

    matches = F.array_sort(
        F.transform(F.filter("claims", is_unsuppressed), format_match)
    )
    return doc_matches_df.select(
        F.col("doc").alias("found_in"), matches.alias("matches")
    )


def _window_key() -> Column:
    """Build the window join key as a struct so that null document keys still match."""
    return F.struct("doc", "stride", "window").alias("window_key")
