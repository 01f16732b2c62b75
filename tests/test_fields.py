"""Decoding rules for landed lines, on made-up lines covering each odd form."""

from __future__ import annotations

from laneflow.plans import ingest

# Made-up landed lines: (line, expected decoded values or None, expected (field, reason)).
FULL = "10,1,60,0,4,0,52,274560"
CASES = [
    (FULL, (10, 1, 60, 0, 4, 0, 52, 274560), None),
    ("10,1,60,0,4,0,52", (10, 1, 60, 0, 4, 0, 52, None), None),
    ("10,1,60,0,4,0,52,,,", (10, 1, 60, 0, 4, 0, 52, None), None),
    ("10,1,60,0,4,0,52,9,x,y,z", (10, 1, 60, 0, 4, 0, 52, 9), None),
    ("10,1,60,0,4,0,52,NA", (10, 1, 60, 0, 4, 0, 52, None), None),
    ("+10,001,-5,0,4,0,52", (10, 1, -5, 0, 4, 0, 52, None), None),
    ("10,1,６５,0,4,0,52", (10, 1, 65, 0, 4, 0, 52, None), None),
    ("10,1,٦٥,0,4,0,52", (10, 1, 65, 0, 4, 0, 52, None), None),
    ("-9223372036854775808,1,2,3,4,0,5", (-9223372036854775808, 1, 2, 3, 4, 0, 5, None), None),
    ("9223372036854775808,1,2,3,4,0,5", None, (0, "not_integer")),
    ("10,1,60,0,4,0,52\r", None, (6, "not_integer")),
    ("10,1,60,0,4,0,52,7\r", (10, 1, 60, 0, 4, 0, 52, None), None),
    ("", None, (0, "not_integer")),
    (",,,", None, (0, "missing")),
    (" 10,1,60,0,4,0,52", None, (0, "not_integer")),
    ("10, 1,60,0,4,0,52", None, (1, "not_integer")),
    ("10,1,61.5,0,4,0,52", None, (2, "not_integer")),
    ("10,1,60,0,4", None, (5, "missing")),
    ("10,1,60", None, (3, "missing")),
    ("10,1,?,0,4,0,52", None, (2, "not_integer")),
    ("10,1,,0,4,0,52", None, (2, "not_integer")),
    ("time,vid,spd,xway,lane,dir,seg,pos", None, (0, "not_integer")),
]


def _lines(spark):
    rows = [(i, "f.csv", None, i + 1, line) for i, (line, _, _) in enumerate(CASES)]
    return spark.createDataFrame(rows, "line_id long, file_name string, file_mtime timestamp, line_no long, line string")


def test_decode_and_rejects(spark):
    lines = _lines(spark)
    decoded = {r.line_id: tuple(r)[3:] for r in ingest.decode_report_lines(lines).collect()}
    rejected = {r.line_id: (r.field, r.reason) for r in ingest.report_line_rejects(lines).collect()}
    for i, (line, values, reject) in enumerate(CASES):
        assert decoded.get(i) == values, (line, decoded.get(i))
        assert rejected.get(i) == reject, (line, rejected.get(i))


def test_job_validity(spark):
    rows = {r.line_id: r for r in ingest.report_line_job_validity(_lines(spark)).collect()}
    five = [i for i, c in enumerate(CASES) if c[0] == "10,1,60,0,4"][0]
    assert rows[five].for_lane_counts and not rows[five].for_speeding and not rows[five].full_report
    cr = [i for i, c in enumerate(CASES) if c[0] == "10,1,60,0,4,0,52\r"][0]
    assert rows[cr].for_lane_counts and not rows[cr].for_speeding and not rows[cr].for_segment_speeds
