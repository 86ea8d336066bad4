"""Column profiling: null counts, exact summary statistics and approximate percentiles."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    ceil,
    col,
    count,
    expr,
    floor,
    inline,
    lit,
    posexplode,
    stddev_samp,
    try_divide,
    when,
    zeroifnull,
)
from pyspark.sql.types import FractionalType, NumericType

from spanwatch.operators.ordered import with_running_totals
from spanwatch.session import materialize


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def null_profile(df: DataFrame) -> DataFrame:
    """Return each column's data type and its non-null and null counts, treating NaN as null."""
    aggregate_structs = []
    for field in df.schema:
        may_be_nan = isinstance(field.dataType, FractionalType)
        non_null_count = (
            f"count({_number(field.name) if may_be_nan else f'`{field.name}`'})"
        )
        aggregate_structs.append(
            f"""struct('{field.name}' AS column_name,
                '{field.dataType.simpleString()}' AS data_type,
                {non_null_count} AS filled_count, count(*) - {non_null_count} AS null_count)"""
        )
    return _aggregate_to_rows(df, aggregate_structs)


def describe(df: DataFrame, percents: Sequence[int] = (25, 50, 75, 90)) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and exact percentiles per numeric column.

    Spark's exact `percentile` collects all distinct values of a column in one task. To avoid that,
    this counts each distinct value and derives the ranks from a distributed running sum.
    """
    columns = numeric_columns(df)
    aggregate_structs = [
        f"""struct('{name}' AS column_name, count({value}) AS value_count, avg({value}) AS mean,
            stddev_samp({value}) AS std, min({value}) AS minimum, max({value}) AS maximum)"""
        for name in columns
        for value in [_number(name)]
    ]
    stats = materialize(_aggregate_to_rows(df, aggregate_structs))

    numeric_df = df.selectExpr(*[f"{_number(name)} AS `{name}`" for name in columns])
    values = numeric_df.unpivot([], columns, "column_name", "value").dropna()
    frequencies = values.groupBy("column_name", "value").agg(count("*").alias("copies"))
    ranked = with_running_totals(
        frequencies, ["column_name"], ["value"], {"copies": F.sum}
    )
    # The statistics have one row per column, so they are small enough to broadcast.
    percentiles = (
        ranked.join(broadcast(stats), "column_name")
        .groupBy("column_name")
        .agg(*[_percentile(percent).alias(f"p{percent}") for percent in percents])
    )
    return stats.join(percentiles, "column_name", "left").select(
        "column_name",
        "value_count",
        "mean",
        "std",
        "minimum",
        *percentiles.columns[1:],
        "maximum",
    )


def approximate_percentiles(
    df: DataFrame, percents: Sequence[int] = (25, 50, 75, 90), accuracy: int = 1000
) -> DataFrame:
    """Estimate percentiles per numeric column in one pass, with rank error up to `1 / accuracy`."""
    fractions = ", ".join(f"{percent / 100}D" for percent in percents)
    aggregate_structs = [
        f"""struct('{name}' AS column_name, count({_number(name)}) AS value_count,
            approx_percentile({_number(name)}, array({fractions}), {accuracy}) AS estimates)"""
        for name in numeric_columns(df)
    ]
    return (
        _aggregate_to_rows(df, aggregate_structs)
        .select("*", posexplode(lit(list(percents))).alias("index", "percent"))
        .selectExpr(
            "column_name", "percent", "value_count", "estimates[index] AS estimate"
        )
    )


def mean_shifts(
    earlier: DataFrame, later: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the means of two DataFrames and the `shift` between them, per group and column.

    The shift is measured in standard deviations of the earlier values. It is null if those are
    constant, or if either DataFrame has no values.
    """
    numeric_exprs = [f"{_number(name)} AS `{name}`" for name in columns]
    combined = earlier.selectExpr(*by, "false AS is_later", *numeric_exprs).union(
        later.selectExpr(*by, "true AS is_later", *numeric_exprs)
    )
    earlier_value = expr("if(is_later, NULL, value)")
    later_value = expr("if(is_later, value, NULL)")
    stddev = when(
        F.min(earlier_value) < F.max(earlier_value), stddev_samp(earlier_value)
    )
    return (
        combined.unpivot([*by, "is_later"], list(columns), "column_name", "value")
        .groupBy(*by, "column_name")
        .agg(
            count(earlier_value).alias("earlier_count"),
            count(later_value).alias("later_count"),
            avg(earlier_value).alias("earlier_mean"),
            avg(later_value).alias("later_mean"),
            try_divide(avg(later_value) - avg(earlier_value), stddev).alias("shift"),
        )
    )


def _number(name: str) -> str:
    return f"nanvl(double(`{name}`), NULL)"


def _aggregate_to_rows(df: DataFrame, aggregate_structs: Sequence[str]) -> DataFrame:
    aggregated = df.selectExpr(f"array({', '.join(aggregate_structs)}) AS lines")
    return aggregated.select(inline("lines"))


def _percentile(percent: int) -> Column:
    """Linearly interpolate between the sorted values around index `(count - 1) * percent / 100`."""
    position = (col("value_count") - 1) * percent / 100
    first_rank = zeroifnull("copies_before")

    def get_value_at_rank(rank: Column) -> Column:
        contains_rank = rank.between(first_rank, first_rank + col("copies") - 1)
        return F.max(when(contains_rank, col("value")))

    lower = get_value_at_rank(floor(position))
    upper = get_value_at_rank(ceil(position))
    interpolated = lower + (upper - lower) * F.max(position - floor(position))
    return when(lower == upper, lower).otherwise(interpolated)
