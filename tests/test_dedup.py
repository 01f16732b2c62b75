"""Removing redelivered copies needs little memory in a task."""

from __future__ import annotations

import pytest

from laneflow.plans import steps, traffic
from laneflow.sources.tables import POSITION_REPORTS_SCHEMA

QUERIES = [
    traffic.dedup_position_reports,
    steps.with_event_time,
    steps.job_fields,
    traffic.impossible_report_rates,
    traffic.segment_speed_quantiles_approx,
]


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_reports_are_shuffled_before_they_are_compared(spark, query):
    """The task that reads a file keeps none of its rows, whose keys are nearly all new."""
    reports = spark.createDataFrame([(1, 0, 10, 1, 50, 0, 4, 0, 52, None)] * 2, POSITION_REPORTS_SCHEMA)
    plan = query(reports)._jdf.queryExecution().executedPlan().toString()
    *_, reading = plan.split("Exchange hashpartitioning(report_seq")
    assert reading != plan and "Aggregate" not in reading
