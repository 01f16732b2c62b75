"""Batch-ordered lateness, first-arrival order and the window queries on made-up reports."""

from __future__ import annotations

from laneflow.plans import exit_lanes, segment_speeds, speeding

COLS = "report_seq long, batch_id long, time long, vid long, spd long, xway long, lane long, dir long, seg long, pos long"


def reports(spark, rows):
    """rows: (seq, batch, time, vid, spd, xway, lane, dir, seg)."""
    return spark.createDataFrame([(*r, None) for r in rows], COLS)


def test_late_report_dropped_only_after_an_earlier_batch_closed_its_hour(spark):
    rows = [
        (1, 0, 10, 1, 50, 0, 4, 0, 52),
        (2, 1, 3700, 1, 50, 0, 4, 0, 52),  # closes hour 0 for later batches
        (3, 1, 20, 1, 50, 0, 4, 0, 52),  # same batch as the closer: counts
        (4, 2, 30, 1, 50, 0, 4, 0, 52),  # later batch: late, dropped
        (4, 2, 30, 1, 50, 0, 4, 0, 52),  # redelivered copy
        (5, 2, 3650, 1, 50, 0, 4, 0, 52),  # out of order but its hour is open
    ]
    got = sorted(tuple(r) for r in exit_lanes.exit_lane_counts(reports(spark, rows)).collect())
    assert got == [(10, 0, 4, 2), (3700, 0, 4, 2)]
    late = exit_lanes.late_exit_lane_reports(reports(spark, rows)).collect()
    assert [(r.report_seq, r.closing_time, r.delay_s) for r in late] == [(4, 3700, 3670)]
    backfill = sorted(tuple(r) for r in exit_lanes.exit_lane_counts_backfill(reports(spark, rows)).collect())
    assert backfill == [(0, 0, 10, 4, 3), (3600, 0, 3650, 4, 2)]


def test_first_time_is_first_arrival_not_least_time(spark):
    rows = [(9, 0, 500, 1, 50, 2, 4, 0, 52), (3, 1, 100, 1, 50, 2, 4, 0, 52), (1, 1, 300, 1, 50, 2, 4, 0, 52)]
    got = [tuple(r) for r in exit_lanes.exit_lane_counts(reports(spark, rows)).collect()]
    assert got == [(500, 2, 4, 3)]


def test_speeding_report_order_xway_and_strict_limit(spark):
    rows = [
        (1, 0, 10, 1, 60, 0, 4, 0, 52),
        (2, 0, 20, 2, 90, 1, 1, 0, 52),
        (3, 1, 40, 1, 61, 0, 4, 0, 52),  # vehicle 1 averages 60.5
        (4, 1, 50, 2, 95, 1, 4, 0, 52),
        (5, 1, 60, 3, 99, 1, 2, 1, 52),  # westbound
        (6, 1, 70, 4, 60, 0, 1, 0, 51),  # exactly 60: not speeding
        (7, 1, 80, 5, 100, 0, 1, 0, 54),  # outside the range
        (8, 2, 3599, 6, 70, 0, 4, 0, 53),
        (9, 3, 3600, 6, 80, 0, 4, 0, 53),
    ]
    got = sorted(tuple(r) for r in speeding.speeding_report(reports(spark, rows)).collect())
    assert got == [(10, 0, 3, "[ 1 - 2 - 6 ]"), (3600, 0, 1, "[ 6 ]")]
    per_vehicle = {(r.window_start, r.vid): r.avg_speed for r in speeding.corridor_speeders(reports(spark, rows)).collect()}
    assert per_vehicle == {(0, 1): 60.5, (0, 2): 92.5, (0, 6): 70.0, (3600, 6): 80.0}


def test_segment_speeds_truncate_and_fastest_keeps_first_rows_xway(spark):
    rows = [
        (1, 0, 10, 1, 60, 0, 4, 0, 52),
        (2, 0, 60, 3, 99, 1, 2, 1, 52),
        (3, 1, 3610, 7, 99, 2, 1, 0, 52),
        (4, 1, 3640, 7, 100, 1, 1, 0, 52),  # 99.5 truncates to 99 and loses the tie to vehicle 3
        (5, 2, 36000, 9, 30, 1, 0, 0, 52),
        (6, 2, 36030, 10, 50, 2, 4, 1, 52),
        (7, 2, 36040, 11, 80, 2, 4, 1, 51),
    ]
    df = reports(spark, rows)
    hourly = sorted(tuple(r) for r in segment_speeds.segment_vehicle_speeds(df).collect())
    assert hourly == [(1, 0, 60), (3, 1, 99), (7, 2, 99), (9, 1, 30), (10, 2, 50)]
    fastest = sorted(tuple(r) for r in segment_speeds.segment_fastest_vehicle(df).collect())
    assert fastest == [(3, 0, 99), (10, 1, 50)]


def test_results_do_not_depend_on_input_order(spark):
    rows = [(i, i // 7, (i * 997) % 20000, i % 5, (i * 31) % 101, i % 3, i % 5, (i // 5) % 2, 50 + i % 5)
            for i in range(1, 400)]
    df = reports(spark, rows)
    shuffled = df.repartition(7, "vid").sortWithinPartitions("time")
    for query in (exit_lanes.exit_lane_counts, speeding.speeding_report, segment_speeds.segment_fastest_vehicle):
        assert sorted(map(tuple, query(df).collect())) == sorted(map(tuple, query(shuffled).collect()))


def test_backfill_table_replaces_only_recomputed_hours(spark, scratch):
    first = reports(spark, [(1, 0, 10, 1, 50, 0, 4, 0, 52), (2, 0, 3700, 1, 50, 0, 4, 0, 52)])
    path = f"{scratch}/backfill"
    exit_lanes.write_backfill(exit_lanes.exit_lane_counts_backfill(first), path)
    later = reports(spark, [(3, 5, 3650, 2, 50, 1, 4, 0, 52), (4, 5, 3610, 2, 50, 1, 4, 0, 52)])
    exit_lanes.write_backfill(exit_lanes.exit_lane_counts_backfill(later), path)
    got = sorted((r.hour_start, r.xway, r.first_time, r.n_reports) for r in exit_lanes.read_backfill(spark, path).collect())
    assert got == [(0, 0, 10, 1), (3600, 1, 3610, 2)]


def test_clean_reports_table(spark, scratch):
    from laneflow.plans import traffic

    rows = [(1, 0, 10, 1, 50, 0, 4, 0, 52), (1, 0, 10, 1, 50, 0, 4, 0, 52), (2, 1, 20, 1, 50, 0, 4, 0, 52)]
    traffic.write_clean_reports(reports(spark, rows), f"{scratch}/clean")
    back = spark.read.parquet(f"{scratch}/clean")
    assert sorted((r.report_seq, r.batch_id) for r in back.collect()) == [(1, 0), (2, 1)]
