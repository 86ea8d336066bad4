"""Tests for physical plan properties that affect performance on large inputs."""

import re

import pytest

from spanwatch.operators import spatial
from spanwatch.operators.features import feature_rows
from spanwatch.plans import catalog
from spanwatch.plans.prerequisites import read_feature_inputs


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def plan_of_query(spark, awkward_dir, plan_of):
    return lambda name: plan_of(catalog.get_all_queries()[name](spark, awkward_dir))


@pytest.mark.parametrize(
    "name",
    [
        "latest_slot_frames",
        "label_opening_slots",
        "ships_before_openings",
        "ships_near_bridges",
    ],
)
def test_range_and_spatial_joins_are_equi_joins_without_python_udfs(
    plan_of_query, name
):
    plan = plan_of_query(name)
    assert not [
        operator
        for operator in ("NestedLoop", "Cartesian", "Python", "Pandas")
        if operator in plan
    ]


def test_features_prune_unused_columns_and_parse_timestamps_once(
    spark, awkward_dir, plan_of
):
    plan = plan_of(feature_rows(*read_feature_inputs(spark, awkward_dir)))
    assert "dim_a" not in plan
    assert plan.count("RLIKE(time#") == 1


def test_label_join_adds_no_broadcast_or_shuffle(spark, awkward_dir, plan_of):
    plan = plan_of(feature_rows(*read_feature_inputs(spark, awkward_dir)))
    assert plan.count(") BroadcastExchange") == 1
    # Expected shuffles: by ship and slot, by ship, spans by time bucket, traffic and openings
    # each by bridge and slot, and by block of a bridge's time series.
    assert plan.count(") Exchange") == 6


def test_recent_entries_are_limited_before_shuffle(plan_of_query):
    assert "row_number(), 4, Partial" in plan_of_query("monitor_recent_entries")


def test_zones_above_size_threshold_are_not_broadcast(spark, awkward_dir, plan_of):
    positions_df, bridges_df, _ = read_feature_inputs(spark, awkward_dir)

    def get_broadcast_columns(threshold_bytes: int) -> set[str]:
        plan = plan_of(
            spatial.join_zones(
                positions_df, bridges_df, broadcast_bytes=threshold_bytes
            )
        )
        return set(
            re.findall(r"(\w+)#", str(re.findall(r"BroadcastExchange\nInput .*", plan)))
        )

    assert "_edges" in get_broadcast_columns(spatial.BROADCAST_THRESHOLD_BYTES)
    hot_cell_columns = {"_cell_size", "_cell_row", "_cell_column", "_salts"}
    assert get_broadcast_columns(100) == hot_cell_columns


def test_observations_are_ranked_before_shuffle_without_sort_aggregate(
    spark, awkward_dir, plan_of
):
    plan = plan_of(feature_rows(*read_feature_inputs(spark, awkward_dir)))
    assert "row_number(), 1, Partial" in plan
    assert "SortAggregate" not in plan
