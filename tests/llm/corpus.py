"""Helpers for building small document DataFrames. All text, including credentials, is synthetic test data."""

from __future__ import annotations

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
SYLLABLES = {
    "aa": ["th", "er", "on", "ing", "ed", "sh"],
    "bb": ["é", "eau", "que", "oi", "ment", "on"],
    "cc": ["ü", "sch", "ung", "ei", "er", "tz"],
}
# Names that collide with the operators' internal columns, plus one that looks like a nested struct field.
CONFLICTING_COLUMNS = (
    "address",
    "blob",
    "carried",
    "count",
    "digest",
    "document",
    "draw",
    "features",
    "fingerprint",
    "first",
    "ids",
    "label",
    "matches",
    "member",
    "name",
    "part",
    "path",
    "place",
    "row",
    "salt",
    "score",
    "tree",
    "value",
    "word",
    "text.length",
)


def generate_prose(seed: int, num_words: int, lang: str = "aa") -> str:
    rng = Random(f"{lang}{seed}")
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [40, 4, 4, 1])[0] for word in words
    ).strip()


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering nulls, blank and very long texts, unusual characters, and duplicate texts, IDs and rows."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n\x0b\x0c"),
        (903, "Word"),
        (
            904,
            "ΣΑΣ İstanbul 日本語の文。 🙂 e\u0301 a\xa0 b\u2003\nc \x00 it's <|endoftext|> 12,5!!",
        ),
        (905, generate_prose(905, 30_000)),
        (906, "ab" * 3_000),
        (907, generate_prose(907, 40)),
        (907, generate_prose(907, 40)),
        (907, generate_prose(908, 40)),
        (909, generate_prose(907, 40)),
        (None, generate_prose(907, 40)),
        (None, generate_prose(910, 40)),
        (None, None),
    ]


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame from rows null-padded to ``SCHEMA``, adding ``CONFLICTING_COLUMNS``."""
    padded_rows = [(*row, None, None, None)[:5] for row in rows]
    return (
        create_df(spark, SCHEMA, padded_rows)
        .coalesce(3)
        .withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})
    )


def to_sorted_tuples(rows: Iterable) -> list[tuple]:
    """Convert rows to tuples and sort them in a null-safe order."""
    return sorted((tuple(row) for row in rows), key=repr)
