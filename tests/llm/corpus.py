"""Helpers for building small synthetic test corpora."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from spanwatch.session import create_local_df

_SYLLABLES = ["ka", "lo", "mi", "ren", "tu", "sa", "vel", "dor", "pé", "ni", "ost", "ü"]
VOCABULARY = [
    a + b + c for a in _SYLLABLES for b in _SYLLABLES for c in ["", *_SYLLABLES]
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  WORDS\n",
    "no break İ 😀 \x00 x\x1fy",
]


def prose(seed: int, size: int = 80, vocabulary: list[str] = VOCABULARY) -> str:
    """Generate a single line of `size` random words."""
    return " ".join(random.Random(seed).choices(vocabulary, k=size))


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    """Split text into words, lowercasing ASCII letters only."""
    return split_words((text or "").encode().lower().decode())


def create_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from rows and a DDL schema string."""
    return create_local_df(spark, rows, StructType.fromDDL(schema))


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame from `(doc_id, text)` pairs."""
    return create_df(spark, rows, "doc_id long, text string")


def with_edge_case_rows(texts: list[str]) -> list[tuple[int | None, str | None]]:
    """Assign IDs to the texts and add edge-case texts, a duplicate row, a duplicate ID and null IDs."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    duplicate_row = (9000, prose(9000))
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        (9000, prose(9001)),
        (None, prose(9002)),
        (None, None),
    ]


def with_clashing_columns(docs_df: DataFrame, *output_columns: str) -> DataFrame:
    """Add columns whose names collide with operators' output and internal columns."""
    names = [
        *output_columns,
        "key",
        "result",
        "_result",
        "variant",
        "count",
        "row",
        "start",
        "odd.name",
    ]
    return docs_df.select("*", *[lit("mine").alias(name) for name in names])


def assert_columns_passed_through(rows: list) -> None:
    """Assert that non-output columns added by `with_clashing_columns` are unchanged."""
    assert rows
    for row in rows:
        assert {
            row[name] for name in ("key", "_result", "count", "row", "odd.name")
        } == {"mine"}
