"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from quietbid.sources.tables import create_small_df

DOCUMENTS_SCHEMA = "doc_id long, text string, source string, n_chars long"
# Column names that the operators also use internally.
CONFLICTING_COLUMNS = [
    "key",
    "doc",
    "hits",
    "spans",
    "size",
    "kept",
    "count",
    "node",
    "removed",
    "score",
    "host",
    "shard",
]
_ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def make_random_words(count: int, seed: object) -> list[str]:
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices("ghijklmnoqruvwxyzéß", k=rng.randint(3, 9)))
        for _ in range(count)
    ]


def make_random_text(word_count: int, seed: object) -> str:
    return " ".join(make_random_words(word_count, seed))


def words_of(text: str | None, *, folded: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        (text or "").translate(_ASCII_LOWERCASE_MAP if folded else {}),
    )


def make_documents(
    spark: SparkSession, texts: Sequence[str | None], sources: Sequence[str | None] = ()
) -> DataFrame:
    """Build a documents DataFrame with sequential ``doc_id`` values starting at 0."""
    rows = zip(texts, sources or ["s"] * len(texts), strict=True)
    return create_small_df(
        spark,
        [(n, text, source, len(text or "")) for n, (text, source) in enumerate(rows)],
        DOCUMENTS_SCHEMA,
    )


def collect_column_by_doc_id(df: DataFrame, column_name: str) -> list:
    return [
        row[column_name] for row in sorted(df.collect(), key=lambda row: row.doc_id)
    ]


LONG_DOC_WORD_COUNT = 150_000
EDGE_CASE_ROWS = [
    (1, None, None, None),
    (2, "", "a", 0),
    (3, " \t\r\n\x0b\x0c", "a", 6),
    (4, make_random_text(LONG_DOC_WORD_COUNT, "long"), "b", None),
    (5, make_random_text(60, "twice"), "b", 1),
    (5, make_random_text(60, "twice"), "b", 1),
    (6, make_random_text(60, "one"), None, 1),
    (6, make_random_text(60, "other"), "", 1),
    (7, "😀" * 100_000, "a", 1),
    (None, make_random_text(60, "unnumbered"), "b", 1),
    (None, None, None, None),
]


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Build documents with nulls, blank and very long texts, duplicate rows and IDs, and conflicting column names."""
    extra_columns = (f"map('{name}', 1) AS {name}" for name in CONFLICTING_COLUMNS)
    return create_small_df(spark, EDGE_CASE_ROWS, DOCUMENTS_SCHEMA).selectExpr(
        "*", *extra_columns, "0 AS `dotted.name`"
    )


def collect_rows_by_doc_id(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``doc_id`` and the given columns as sorted tuples, with null IDs last."""
    return sorted(
        map(tuple, df.select("doc_id", *columns).collect()),
        key=lambda row: (row[0] is None, repr(row)),
    )
