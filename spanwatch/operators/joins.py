"""Join a large, possibly skewed DataFrame to a lookup table with few rows per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    count,
    desc,
    explode,
    ifnull,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
    zeroifnull,
)

from spanwatch.session import materialize

BROADCAST_THRESHOLD_BYTES = 32 * 1024 * 1024
ROWS_PER_SALT = 50_000
_MAX_SALTS = 10_000
_MAX_HOT_KEYS = 10_000
_BYTES_PER_VALUE = 32


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    max_broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Use a broadcast join if the lookup table is small, and a salted join otherwise.

    The size estimate assumes that `lookup` has no array or map columns.
    """
    lookup = materialize(lookup)
    str_bytes = [
        zeroifnull(octet_length(name))
        for name, dtype in lookup.dtypes
        if dtype == "string"
    ]
    row_bytes = sum(str_bytes, lit(_BYTES_PER_VALUE * len(lookup.columns)))
    (estimated_bytes,) = lookup.agg(zeroifnull(F.sum(row_bytes))).first()
    if estimated_bytes <= max_broadcast_bytes:
        return df.join(broadcast(lookup), list(join_keys), how)
    return salted_join(df, lookup, join_keys, spread_by, how)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Run a shuffle join, salting hot keys to spread their rows across tasks.

    Rows are counted per key first. Each hot key gets salt buckets in proportion to its row count,
    assigned by a hash of `spread_by`, and only the lookup rows of hot keys are replicated. The hot
    key list is capped so that it can be broadcast. A key excluded by the cap holds at most 1/10,000
    of the rows and is joined unsalted.
    """
    join_keys = list(join_keys)
    hot_keys = broadcast(
        df.groupBy(*join_keys)
        .agg(ceil(count("*") / rows_per_salt).alias("_salts"))
        .filter("_salts > 1")
        .orderBy(desc("_salts"), *join_keys)
        .limit(_MAX_HOT_KEYS)
    )
    num_salts = least(ifnull("_salts", lit(1)), lit(_MAX_SALTS))

    def with_salt(side: DataFrame, salt: Column) -> DataFrame:
        return side.join(hot_keys, join_keys, "left").select(
            *side.columns, salt.alias("_salt")
        )

    salted = with_salt(df, pmod(xxhash64(*spread_by), num_salts))
    # Force a sort-merge join: Spark's size estimate ignores replication and could pick a broadcast.
    replicated = with_salt(lookup, explode(sequence(lit(0), num_salts - 1))).hint(
        "merge"
    )
    return salted.join(replicated, [*join_keys, "_salt"], how).drop("_salt")
