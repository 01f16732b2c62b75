"""Position-report queries against their reference SQL on real test tables."""

from __future__ import annotations

import pytest

from laneflow.plans import exit_lanes, report_table, segment_speeds, speeding, traffic
from tests.compare import assert_same
from tests.conftest import data_dir

CASES = {
    "exit_lane_counts": (exit_lanes.exit_lane_counts_query, exit_lanes.EXIT_LANE_COUNTS_SQL),
    "exit_lane_counts_backfill": (exit_lanes.exit_lane_counts_backfill_query, exit_lanes.EXIT_LANE_COUNTS_BACKFILL_SQL),
    "late_exit_lane_reports": (exit_lanes.late_exit_lane_reports_query, exit_lanes.LATE_EXIT_LANE_REPORTS_SQL),
    "speeding_report": (speeding.speeding_report_query, speeding.SPEEDING_REPORT_SQL),
    "corridor_speeders": (speeding.corridor_speeders_query, speeding.CORRIDOR_SPEEDERS_SQL),
    "speeding_report_backfill": (speeding.speeding_report_backfill_query, speeding.SPEEDING_REPORT_BACKFILL_SQL),
    "segment_report_table": (report_table.segment_report_table_query, report_table.SEGMENT_CONTENTS_SQL),
    "speeding_corrections": (speeding.speeding_corrections_query, speeding.SPEEDING_CORRECTIONS_SQL),
    "speeders_per_xway": (speeding.speeders_per_xway_query, speeding.SPEEDERS_PER_XWAY_SQL),
    "segment_vehicle_speeds": (segment_speeds.segment_vehicle_speeds_query, segment_speeds.SEGMENT_VEHICLE_SPEEDS_SQL),
    "segment_fastest_vehicle": (segment_speeds.segment_fastest_vehicle_query, segment_speeds.SEGMENT_FASTEST_VEHICLE_SQL),
    "segment_vehicle_speeds_all_segments": (
        segment_speeds.segment_vehicle_speeds_all_segments_query,
        segment_speeds.SEGMENT_VEHICLE_SPEEDS_ALL_SEGMENTS_SQL,
    ),
    "segment_fastest_all_segments": (
        segment_speeds.segment_fastest_all_segments_query,
        segment_speeds.SEGMENT_FASTEST_ALL_SEGMENTS_SQL,
    ),
    "segment_vehicle_speeds_backfill": (
        segment_speeds.segment_vehicle_speeds_backfill_query,
        segment_speeds.SEGMENT_VEHICLE_SPEEDS_BACKFILL_SQL,
    ),
    "dedup_position_reports": (traffic.dedup_position_reports_query, traffic.DEDUP_POSITION_REPORTS_SQL),
    "lane_counts_all_lanes": (traffic.lane_counts_all_lanes_query, traffic.LANE_COUNTS_ALL_LANES_SQL),
    "vehicles_per_hour": (traffic.vehicles_per_hour_query, traffic.VEHICLES_PER_HOUR_SQL),
    "impossible_report_rates": (traffic.impossible_report_rates_query, traffic.IMPOSSIBLE_REPORT_RATES_SQL),
    "top_reporting_vehicles": (traffic.top_reporting_vehicles_query, traffic.TOP_REPORTING_VEHICLES_SQL),
    "arrival_lag_by_batch": (traffic.arrival_lag_by_batch_query, traffic.ARRIVAL_LAG_BY_BATCH_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, scale):
    query, sql = CASES[name]
    tables = data_dir(scale)
    n = assert_same(query(spark, tables), tables, sql)
    if scale == "odd":
        assert n > 0


def test_shuffle_join_beyond_the_broadcast_limit(spark, monkeypatch):
    from laneflow.operators import joins

    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        tables = data_dir("odd")
        for name in ("exit_lane_counts", "segment_fastest_all_segments", "speeding_report"):
            query, sql = CASES[name]
            df = query(spark, tables)
            assert_same(df, tables, sql)
            assert "BroadcastHashJoin" not in df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
