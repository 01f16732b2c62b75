"""Readers for the report tables and landed text files, and result sinks."""

from laneflow.sources.tables import (
    JOB_REQUESTS_SCHEMA,
    POSITION_REPORTS_SCHEMA,
    REPORT_LINES_SCHEMA,
    read_job_requests,
    read_position_reports,
    read_report_lines,
    read_table,
)

__all__ = [
    "JOB_REQUESTS_SCHEMA",
    "POSITION_REPORTS_SCHEMA",
    "REPORT_LINES_SCHEMA",
    "read_job_requests",
    "read_position_reports",
    "read_report_lines",
    "read_table",
]
