"""Traffic metrics per bridge zone and time slot.

After aggregation, a bridge has one row per slot (35,000 a year) regardless of traffic volume, so
window partitions by bridge stay small.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, col, expr, lead, lit, zeroifnull

from spanwatch.functions.ships import Approach, is_larger, is_moving, legacy_approach
from spanwatch.operators.resampling import explode_spans
from spanwatch.operators.rows import explode_range
from spanwatch.operators.spatial import join_zones
from spanwatch.schemas import TRAFFIC_METRICS

SIZE_COLUMNS = ["width", "length"]
COUNT_COLUMNS = [name for name in TRAFFIC_METRICS if not name.startswith("average_")]
# The metrics are derived from these integer totals, which can be added and subtracted exactly.
TOTAL_COLUMNS = [
    *COUNT_COLUMNS,
    *[f"{size}_{stat}" for size in SIZE_COLUMNS for stat in ("sum", "count")],
]


def compute_ship_contributions(
    spans: DataFrame,
    bridges: DataFrame,
    approach: Callable[[], Approach] = legacy_approach,
) -> DataFrame:
    """Compute each ship's contribution to `TOTAL_COLUMNS` per bridge zone and `slot` it is in."""
    approach_flags = approach()
    contribution_exprs = {
        "moving_boats_count": is_moving(),
        # Resampling yields one row per ship and slot, so the row count is the distinct ship count.
        "unique_boats_count": lit(1),
        "boats_moving_towards_bridge_count": approach_flags.is_towards,
        "boats_closer_than_1km": approach_flags.is_near,
        "larger_ship_count": is_larger(),
    }
    for size in SIZE_COLUMNS:
        contribution_exprs[f"{size}_sum"] = zeroifnull(size)
        contribution_exprs[f"{size}_count"] = col(size).isNotNull()
    matched = join_zones(spans, bridges, compute_once=True)
    contributions = matched.withColumns(
        {name: contribution_exprs[name].cast("int") for name in TOTAL_COLUMNS}
    )
    return explode_spans(contributions, "bridge_id")


def slot_totals(contributions: DataFrame) -> DataFrame:
    """Sum `TOTAL_COLUMNS` per bridge and slot."""
    sums = [expr(f"sum({name}) AS {name}") for name in TOTAL_COLUMNS]
    return contributions.groupBy("bridge_id", "slot").agg(*sums)


def compute_traffic_metrics(totals: DataFrame) -> DataFrame:
    """Compute the seven traffic metrics per bridge and slot. Null totals indicate an empty slot."""
    exprs = {name: f"zeroifnull({name})" for name in COUNT_COLUMNS}
    exprs |= {
        f"average_{size}": f"try_divide({size}_sum, {size}_count)"
        for size in SIZE_COLUMNS
    }
    return totals.selectExpr(
        "bridge_id", "slot", *[f"{exprs[n]} AS {n}" for n in TRAFFIC_METRICS]
    )


def aggregate_occupied_slots(
    spans: DataFrame,
    bridges: DataFrame,
    approach: Callable[[], Approach] = legacy_approach,
) -> DataFrame:
    """Compute traffic metrics for every slot with at least one ship in the bridge's zone."""
    return compute_traffic_metrics(
        slot_totals(compute_ship_contributions(spans, bridges, approach))
    )


def fill_slot_gaps(occupied_slots: DataFrame) -> DataFrame:
    """Fill gaps between each bridge's first and last slot with zero counts and null averages."""
    gap_end = coalesce(lead("slot").over(bridge_slot_window()) - 1, "slot")
    ranges = occupied_slots.withColumn("_gap_end", gap_end).withColumnRenamed(
        "slot", "_occupied"
    )
    filled = explode_range(
        ranges, "slot", col("_occupied"), col("_gap_end"), deal_by=["bridge_id"]
    )
    metric_exprs = [
        f"if(slot = _occupied, {name}, {0 if name in COUNT_COLUMNS else 'NULL'}) AS {name}"
        for name in TRAFFIC_METRICS
    ]
    return filled.selectExpr("bridge_id", "slot", *metric_exprs)


def has_sizes() -> Column:
    """Return whether a slot's average width and length are both non-null."""
    return expr("average_width IS NOT NULL AND average_length IS NOT NULL")


def bridge_slot_window():
    """Return a window partitioned by bridge and ordered by slot."""
    return Window.partitionBy("bridge_id").orderBy("slot")
