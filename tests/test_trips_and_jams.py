"""Trips, distances and jams against reference SQL, and on small rows."""

from __future__ import annotations

import pytest

from laneflow.plans import jams, trips
from laneflow.sources.tables import POSITION_REPORTS_SCHEMA
from tests.compare import assert_same
from tests.conftest import data_dir

CASES = {
    "vehicle_trips": (trips.vehicle_trips_query, trips.VEHICLE_TRIPS_SQL),
    "eastbound_average_distance": (trips.eastbound_average_distance_query, trips.EASTBOUND_AVERAGE_DISTANCE_SQL),
    "origin_destination_trips": (trips.origin_destination_trips_query, trips.ORIGIN_DESTINATION_SQL),
    "traffic_jams": (jams.traffic_jams_query, jams.TRAFFIC_JAMS_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, scale):
    query, sql = CASES[name]
    tables = data_dir(scale)
    assert assert_same(query(spark, tables), tables, sql) > 0


def _reports(spark, rows):
    """Reports from (time, vid, spd, seg, pos); one expressway, eastbound."""
    full = [(i, 0, t, vid, spd, 0, 1, 0, seg, pos) for i, (t, vid, spd, seg, pos) in enumerate(rows)]
    return spark.createDataFrame(full, POSITION_REPORTS_SCHEMA)


def test_a_gap_of_exactly_the_limit_joins_and_a_longer_one_splits(spark):
    reports = _reports(spark, [(-130, 7, 50, 1, None), (-10, 7, 50, 2, 10), (110, 7, 50, 3, 500), (231, 7, 50, 4, None)])
    rows = sorted(tuple(r) for r in trips.vehicle_trips(reports).collect())
    assert rows == [(7, 0, 0, -130, 110, 3, 1, 3, 490), (7, 0, 0, 231, 231, 1, 4, 4, None)]


def test_reports_of_one_second_are_ordered_by_sequence(spark):
    reports = _reports(spark, [(5, 7, 50, 9, None), (5, 7, 50, 1, None), (5, 7, 50, 4, None)])
    assert [(r.start_seg, r.end_seg) for r in trips.vehicle_trips(reports).collect()] == [(9, 4)]


def test_trips_faster_than_any_car_do_not_count(spark):
    rows = [(0, 1, 50, 1, 0), (3, 1, 50, 1, 440), (0, 2, 50, 1, 0), (3, 2, 50, 1, 441), (0, 3, 50, 1, 5), (9, 3, 50, 1, None)]
    assert [tuple(r) for r in trips.average_distance(_reports(spark, rows)).collect()] == [(0, 1, 440.0)]


def test_journeys_leave_out_single_reports_and_impossible_steps(spark):
    rows = [(0, 1, 50, 1, 0), (100, 1, 50, 2, None), (200, 1, 50, 3, 9000), (0, 2, 50, 1, 0), (50, 2, 50, 3, 7400),
            (0, 3, 50, 1, 0), (119, 3, 50, 2, None), (130, 3, 50, 3, 19100), (0, 4, 50, 1, 5), (400, 4, 50, 3, 90000), (410, 4, 50, 3, 90010)]
    found = sorted(tuple(r) for r in trips.origin_destination_trips(_reports(spark, rows)).collect())
    assert found == [(0, 0, 1, 3, 1, 200.0), (0, 0, 3, 3, 1, 10.0)]


def test_jam_ends_with_an_interval_without_reports_or_at_the_limit(spark):
    rows = [(0, 1, 10, 5, 0), (299, 2, 20, 5, 0), (300, 1, 39, 5, 0), (600, 1, 40, 5, 0), (900, 1, 0, 5, 0), (1500, 1, 0, 5, 0)]
    found = sorted(tuple(r)[3:] for r in jams.traffic_jams(_reports(spark, rows)).collect())
    assert found == [(0, 600, 3, 2, 23.0), (900, 1200, 1, 1, 0.0), (1500, 1800, 1, 1, 0.0)]


def test_empty_table(spark):
    none = _reports(spark, [])
    assert not trips.vehicle_trips(none).collect()
    assert not trips.average_distance(none).collect()
    assert not trips.origin_destination_trips(none).collect()
    assert not jams.traffic_jams(none).collect()
