"""Train/test splits and cross-validation folds for feature rows.

Random values are derived by hashing the row key with a seed. They are independent of row order and
partitioning, so a row's random train/test assignment is stable as the table grows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when, xxhash64, zeroifnull

from spanwatch.functions.times import epoch_micros
from spanwatch.operators.labels import HORIZON
from spanwatch.operators.ordered import with_row_number
from spanwatch.schemas import LABEL, SLOT_KEY

DEFAULT_SEED = 1
TEST_PERCENT = 20
_DRAW_RESOLUTION = 2**40


def uniform_draw(seed: int | str, *key_cols: str) -> Column:
    """Hash the seed and key columns to a deterministic, uniformly distributed value in [0, 1)."""
    return (
        pmod(xxhash64(lit(seed), *key_cols), lit(_DRAW_RESOLUTION)) / _DRAW_RESOLUTION
    )


def with_random_split(df: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Add `subset`: 'test' for a random 20% of the rows and 'train' for the rest."""
    is_test = uniform_draw(seed, *SLOT_KEY) < TEST_PERCENT / 100
    return df.withColumn("subset", when(is_test, "test").otherwise("train"))


def with_time_split(df: DataFrame) -> DataFrame:
    """Add `subset`: 'test' for the last 20% of the time range and 'train' before it.

    Earlier rows whose label horizon overlaps the test period are marked 'gap' to prevent leakage.
    """
    time = epoch_micros(col("time"))
    start, end = df.agg(zeroifnull(F.min(time)), zeroifnull(F.max(time))).first()
    cutoff = end - (end - start) * TEST_PERCENT // 100
    horizon_end = epoch_micros(col("time") + lit(HORIZON))
    subset = (
        when(time >= cutoff, "test")
        .when(horizon_end < cutoff, "train")
        .otherwise("gap")
    )
    return df.withColumn("subset", subset)


def with_fold(df: DataFrame, n_folds: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """Add a zero-based `fold`, stratified by label and assigned round-robin in random order."""
    randomized = df.withColumn("_draw", uniform_draw(f"folds {seed}", *SLOT_KEY))
    ranked = with_row_number(randomized, "_turn", [LABEL], ["_draw", *SLOT_KEY])
    return ranked.withColumn("fold", (col("_turn") % n_folds).cast("int")).drop(
        "_draw", "_turn"
    )
