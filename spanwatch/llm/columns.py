"""Text column expressions and helpers for adding result columns without name collisions."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    inline,
    lit,
    regexp_extract_all,
    shiftrightunsigned,
    struct,
    transform,
    translate,
    xxhash64,
)

# Listed individually: Java regex uses one lookup table for these, but tests ranges sequentially.
WHITESPACE_CHARS = r"\x20\t\n\x0B\f\r"
WORD_PATTERN = f"[^{WHITESPACE_CHARS}]+"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def extract_matches(text: Column | str, pattern: str) -> Column:
    """Extract non-overlapping regex matches from left to right. Null gives an empty array."""
    return regexp_extract_all(null_to_empty(text), lit(pattern), 0)


def words(text: Column | str) -> Column:
    """Split text into an array of words."""
    return extract_matches(text, WORD_PATTERN)


def lower_ascii(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def held_out(num_folds: int) -> Column:
    """Return whether `doc_id` hashes to the one fold in `num_folds` held out from training."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(0)


def uniform(*seeds: Column | str) -> Column:
    """Hash `seeds` to a deterministic pseudorandom number in the open interval (0, 1)."""
    return (shiftrightunsigned(xxhash64(*seeds), 12) + 0.5) / float(2**52)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even if `func` uses it per array element."""
    return transform(array(value), lambda x: func(x))[0]


def document_key() -> Column:
    """Build a non-null key that distinguishes documents even if ids are null or duplicated."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"), F.hash("text").alias("variant")
    )


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct into top-level columns, replacing existing columns with the same names.

    The struct is evaluated once per row because Spark never inlines a generator into later filters.
    """
    generator = inline(array(struct_col))
    field_names = {name.lower() for name in df.select(generator).columns}
    passthrough_columns = [
        name.replace("`", "``")
        for name in df.columns
        if name.lower() not in field_names
    ]
    return df.select(*[f"`{name}`" for name in passthrough_columns], generator)


def join_results(
    docs: DataFrame,
    results: DataFrame,
    build_fields: Callable[[Column], Column],
    join_key: Column | None = None,
) -> DataFrame:
    """Left-join `results` to `docs`, adding `build_fields(result)` for the matching row or null.

    `results` must be unique on `key`, which is matched to `join_key` (default: `document_key()`).
    """
    key_alias, result_alias = (
        "_" * max(map(len, docs.columns)) + name for name in ("key", "result")
    )
    # Compute the join key before the shuffle so text is shuffled only if it is needed downstream.
    keyed_docs = docs.withColumn(
        key_alias, document_key() if join_key is None else join_key
    )
    # Force a sort-merge join because Spark can't estimate the size of results containing arrays.
    result_structs = results.select(struct("*").alias(result_alias)).hint("merge")
    joined = keyed_docs.join(
        result_structs, col(key_alias) == col(result_alias)["key"], "left"
    )
    return with_struct_fields(joined, build_fields(col(result_alias))).drop(
        key_alias, result_alias
    )
