"""Generate random features in plausible ranges to smoke test loading and scoring a saved model."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import floor

from spanwatch.models.splits import DEFAULT_SEED, uniform_draw
from spanwatch.schemas import LONG, MODEL_INPUTS, parse_lag_name

# Inclusive lower bound and exclusive upper bound of each traffic feature.
PLAUSIBLE_RANGES = {
    "moving_boats_count": (0, 50),
    "unique_boats_count": (5, 30),
    "boats_moving_towards_bridge_count": (0, 20),
    "average_width": (5, 15),
    "average_length": (10, 25),
    "boats_closer_than_1km": (0, 10),
    "larger_ship_count": (0, 5),
}


def generate_random_features(
    bridges_df: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate one row of independent uniform features per bridge, deterministic by seed and ID."""
    feature_cols = []
    for name, data_type in MODEL_INPUTS.items():
        low, high = PLAUSIBLE_RANGES[parse_lag_name(name)[0]]
        value = uniform_draw(f"{name} {seed}", "bridge_id") * (high - low) + low
        feature_cols.append((floor(value) if data_type == LONG else value).alias(name))
    return bridges_df.select("bridge_id", *feature_cols)
