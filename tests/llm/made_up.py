"""Synthetic texts and documents for the tests, including edge cases and corrupted data."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ledgerlight.sources.figures import create_literal_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {
    "aa": ["ka", "lo", "mi", "nu", "ta", "ri", "so", "ve"],
    "bb": ["sch", "ein", "ung", "ber", "ö", "tz", "eit", "ach"],
    "cc": ["да", "не", "ро", "ми", "ка", "сть", "по", "лю"],
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n\n",
    "x",
    "12 34 ?!",
    "One two THREE",
    "one two three",
    "nul\0byte and\xa0no-break spaces\x85here\x1c",
    "中文没有空格。\n日本語もない \U0001f600\U0001f600 é İstanbul ǅ",
    "same line\nsame line\nsame line\r\n\nsame line",
    "a b c a b c a b c d #*$%&|<>",
    "  leading and trailing  ",
    "w" * 20_000,
]
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "row size count key epoch label lines removed identity document origin component_id score ids a.b".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed: int, words: int = 80, lang: str = "aa") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words)
    )


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    """Return the text with words randomly replaced, inserted or deleted."""
    rng, words = random.Random(seed), text.split()
    for edit_index in range(num_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randint(0, 1)] = [
            f"new{seed}x{edit_index}"
        ] * rng.randint(0, 1)
    return " ".join(words)


def create_documents_from_rows(
    spark: SparkSession, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text, lang, source) rows."""
    return create_literal_df(
        spark,
        [(*row, None if row[1] is None else len(row[1])) for row in rows],
        DOCUMENT_SCHEMA,
    )


def create_documents_from_texts(
    spark: SparkSession, texts: Iterable[str | None], lang: str = "aa"
) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return create_documents_from_rows(
        spark, [(doc_id, text, lang, "web") for doc_id, text in enumerate(texts)]
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows with edge-case texts, a very long text, nulls in every column, a duplicate row and an ID conflict."""
    duplicate_row = (100, prose(100), "aa", "web")
    return [
        *((doc_id, text, "aa", "web") for doc_id, text in enumerate(EDGE_CASE_TEXTS)),
        (
            -(2**63),
            "\n".join(prose(seed, 20) for seed in range(1000, 4000)),
            "aa",
            "books",
        ),
        (2**63 - 1, prose(99), None, None),
        duplicate_row,
        duplicate_row,
        (101, prose(101), "aa", "web"),
        (101, prose(102), "aa", "books"),
        (None, prose(103), "aa", "web"),
        (None, None, None, None),
    ]


def with_conflicting_columns(docs_df: DataFrame) -> DataFrame:
    return docs_df.select(
        "*", *(lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def create_edge_case_documents(spark: SparkSession) -> DataFrame:
    return with_conflicting_columns(
        create_documents_from_rows(spark, make_edge_case_rows())
    )


def create_labels_df(spark: SparkSession, labels: Iterable[tuple]) -> DataFrame:
    return create_literal_df(spark, labels, "doc_id long, label int")
