"""General-purpose row operations that tolerate key skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    desc,
    explode,
    floor,
    least,
    lit,
    max_by,
    min_by,
    row_number,
    sequence,
    struct,
    when,
)

from spanwatch.session import get_shuffle_partitions

_MAX_ARRAY_LENGTH = 4096
_RANGE_STARTS_PER_BUCKET = 128


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column, ensuring it is evaluated only once per row.

    The optimizer inlines a regular column's expression into every filter that references it, but
    does not inline the output of a generator.
    """
    return df.withColumn(name, explode(array(value)))


def explode_range(
    df: DataFrame, name: str, first: Column, last: Column, deal_by: Sequence[str] = ()
) -> DataFrame:
    """Emit a row per integer `name` from `first` to `last` inclusive; empty ranges emit none.

    Values are generated in chunks to bound memory use. For potentially long ranges, pass `deal_by`
    to repartition the chunks by those columns before exploding them. Chunks with nearby starts
    share a partition, so sums grouped by `name` benefit from partial aggregation before a shuffle.
    """
    chunk_start = col("_stretch")
    range_end = col("_last")
    chunks = (
        df.withColumns({"_first": first, "_last": last})
        .filter("_first <= _last")
        .withColumn(
            "_stretch", explode(sequence("_first", range_end, lit(_MAX_ARRAY_LENGTH)))
        )
    )
    if deal_by:
        bucket = floor(chunk_start / _RANGE_STARTS_PER_BUCKET)
        chunks = chunks.repartition(
            get_shuffle_partitions(df.sparkSession), *deal_by, bucket
        )
    values = sequence(
        chunk_start, least(chunk_start + (_MAX_ARRAY_LENGTH - 1), range_end)
    )
    return chunks.withColumn(name, explode(values)).drop("_first", "_last", "_stretch")


def first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Column | str
) -> DataFrame:
    """Keep the row with the lowest `order_by` per key, using map-side partial aggregation."""
    return _one_per_key(df, key, min_by(_non_key_struct(df, key), order_by))


def last_per_key(
    df: DataFrame, key: Sequence[str], order_by: Column | str
) -> DataFrame:
    """Keep the row with the highest `order_by` per key, using map-side partial aggregation."""
    return _one_per_key(df, key, max_by(_non_key_struct(df, key), order_by))


def _one_per_key(df: DataFrame, key: Sequence[str], row_agg: Column) -> DataFrame:
    return df.groupBy(*key).agg(row_agg.alias("_row")).select(*key, "_row.*")


def _non_key_struct(df: DataFrame, key: Sequence[str]) -> Column:
    return struct(*[name for name in df.columns if name not in key])


def top_n_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column], count: int
) -> DataFrame:
    """Return the first `count` rows of each group, with their rank as `place`.

    Spark also applies the limit per input partition, so a large group is never shuffled in full.
    """
    rank = row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("place", rank).filter(col("place") <= count)


def top_counts(df: DataFrame, key: str, name: str, count: int) -> DataFrame:
    """Return the `count` most frequent keys as `(place, key, name)`; ties sort by ascending key."""
    counts = df.filter(col(key).isNotNull()).groupBy(key).agg(F.count("*").alias(name))
    return top_n_per_group(counts, [], [desc(name), asc(key)], count).select(
        "place", key, name
    )


def with_upsert_action(
    incoming: DataFrame, existing: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Label each incoming row 'inserted', 'updated' or 'unchanged' by null-safe value equality."""
    values = _non_key_struct(existing, key)
    action = (
        when(col("_stored").isNull(), "inserted")
        .when(col("_stored") == values, "unchanged")
        .otherwise("updated")
    )
    joined = incoming.join(
        existing.select(*key, values.alias("_stored")), list(key), "left"
    )
    return joined.withColumn("action", action).drop("_stored")
