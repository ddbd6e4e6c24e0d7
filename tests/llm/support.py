"""Helpers for building small test corpora of synthetic text generated from syllables."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import get_physical_plan, make_df

SYLLABLES = {
    "north": "sk or vik ja tor ny hed sund".split(),
    "south": "ño la ci ón ma ri os que".split(),
    "east": "жи ла мо ст ра ню че ко".split(),
    "isle": "ka hu le wa mo ni pu a".split(),
    "west": "th ing er ough sh ly ed wh".split(),
    "lake": "ää ti kk uu ne ll yy po".split(),
    "hill": "sch ung ei tz ber ch pf ge".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "a",
    "12 34 !!",
    "\x00",
    "Ünï 日本語 🙂\u00a0x",
    "it's  'll\n\n",
]


def prose(n_words: int, seed: int, language: str = "west") -> str:
    """Generate words of one to four syllables, deterministically for a given seed."""
    rng = random.Random(f"{language}{seed}")
    words = (
        rng.choices(SYLLABLES[language], k=rng.randint(1, 4)) for _ in range(n_words)
    )
    return " ".join(map("".join, words))


def junk(n_words: int, seed: int, language: str = "west") -> str:
    """Generate low-quality text that is all uppercase or full of symbols."""
    words = prose(n_words, seed, language).split()
    return " ".join(f"{word.upper()}!!" if seed % 2 else f"{word}$$$" for word in words)


# Exceeds the kernel chunk size.
LONG_TEXT = prose(200_000, seed=-1)


def documents(spark: SparkSession, texts: list) -> DataFrame:
    """Create a DataFrame of documents with sequential IDs starting at 0."""
    return make_text_df(spark, list(enumerate(texts)))


def make_text_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` tuples."""
    return make_df(spark, rows, "doc_id long, text string")


def add_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns, each with its own name as a literal value."""
    return df.withColumns({name: F.lit(name) for name in names})


def collect_sorted(df: DataFrame, key: str = "doc_id") -> list[dict]:
    """Collect rows as dictionaries, sorted by ``key`` with nulls last."""
    return df.toArrow().sort_by(key).to_pylist()


def runs_python(df: DataFrame) -> bool:
    """Return whether the physical plan sends rows to Python workers."""
    return any(
        keyword in get_physical_plan(df) for keyword in ("Python", "Pandas", "Arrow")
    )
