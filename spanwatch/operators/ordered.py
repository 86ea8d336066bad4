"""Skew-tolerant running aggregates over ordered data.

A window partitioned by ship sends all of a ship's rows to one task, and the placeholder ID shared
by many transponders is a hot key. Instead, the data is range-partitioned into evenly sized
segments regardless of key boundaries. Each segment is scanned independently, seeded with a one-row
summary of the key's preceding segments.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc_nulls_last,
    lit,
    spark_partition_id,
    zeroifnull,
)

from spanwatch.session import materialize, get_shuffle_partitions


def with_running_totals(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column | str],
    aggs: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    """For each column in `aggs`, add `<column>_before`, aggregated over the key's preceding rows.

    Each aggregate must be able to merge its own partial results, as `F.sum`, `F.min` and `F.max`
    can. The result is null for a key's first row. Rows that tie on `order_by` stay in one segment
    in arbitrary order. If `key` is empty, all rows form a single group.
    """
    if not key:
        single_group = df.withColumn("_whole", lit(True))
        return with_running_totals(single_group, ["_whole"], order_by, aggs).drop(
            "_whole"
        )
    partitioned = df.repartitionByRange(*key, *order_by)
    segments = materialize(partitioned.withColumn("_segment", spark_partition_id()))

    preceding_segments = _preceding_rows_frame(
        Window.partitionBy(*key).orderBy("_segment")
    )
    summaries = (
        segments.groupBy(*key, "_segment")
        .agg(*[agg_fn(name).alias(name) for name, agg_fn in aggs.items()])
        .withColumns(
            {
                name: agg_fn(name).over(preceding_segments)
                for name, agg_fn in aggs.items()
            }
        )
        .dropna(how="all", subset=list(aggs))
        .withColumn("_is_summary", lit(True))
    )

    segment_window = Window.partitionBy(*key, "_segment")
    preceding_rows = _preceding_rows_frame(
        segment_window.orderBy(desc_nulls_last("_is_summary"), *order_by)
    )
    running_aggs = {
        f"{name}_before": agg_fn(name).over(preceding_rows)
        for name, agg_fn in aggs.items()
    }
    return (
        segments.unionByName(summaries, allowMissingColumns=True)
        .repartitionById(get_shuffle_partitions(df.sparkSession), "_segment")
        .withColumns(running_aggs)
        .filter(col("_is_summary").isNull())
        .drop("_segment", "_is_summary")
    )


def with_row_number(
    df: DataFrame, name: str, key: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add a 1-based bigint row number within each key."""
    counted = with_running_totals(
        df.withColumn("_one", lit(1)), key, order_by, {"_one": F.sum}
    )
    return counted.withColumn(name, zeroifnull("_one_before") + 1).drop(
        "_one", "_one_before"
    )


def _preceding_rows_frame(window):
    return window.rowsBetween(Window.unboundedPreceding, -1)
