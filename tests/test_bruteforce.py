"""Randomized checks against plain-Python versions of the rules."""

from __future__ import annotations

import random
import re
from collections import defaultdict

from pyspark.sql import functions as F

from laneflow.functions.fields import parse_long
from laneflow.plans import exit_lanes, segment_speeds

_INTEGER = re.compile(r"[+-]?\d+", re.UNICODE)


def _python_parse(text: str):
    if not _INTEGER.fullmatch(text):
        return None
    value = int(text)
    return value if -(2**63) <= value < 2**63 else None


def test_parse_long_matches_python_rule(spark):
    rng = random.Random(7)
    # Made-up field texts mixing ASCII and other-script digits, signs and junk.
    alphabet = list("0123456789") * 4 + list("+- .x\r,") + ["６", "٥", "०", "٣", "A"]
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 6))) for _ in range(3000)]
    texts += ["9223372036854775807", "9223372036854775808", "-9223372036854775808", "+0", "-", "+"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i long, t string")
    got = {r.i: r.v for r in df.select("i", parse_long(F.col("t")).alias("v")).collect()}
    for i, t in enumerate(texts):
        assert got[i] == _python_parse(t), repr(t)


def _random_reports(rng, n):
    rows, seq, batch = [], 0, 0
    for _ in range(n):
        batch += rng.choice([0, 0, 1])
        seq += 1
        base = batch * 600
        t = max(0, base + rng.randint(-7200, 1200)) if rng.random() < 0.2 else base + rng.randint(0, 600)
        row = (seq, batch, t, rng.randint(1, 6), rng.randint(0, 100), rng.randint(0, 2),
               rng.choice([4, 4, 1]), rng.randint(0, 1), rng.choice([51, 52, 52, 53]), None)
        rows.append(row)
        if rng.random() < 0.05:
            rows.append(row)  # a redelivered copy
    return rows


def _python_live(rows, keep):
    """Kept, deduplicated reports that are not late, per the batch-ordered rule."""
    kept = {r[0]: r for r in rows if keep(r)}.values()
    by_batch = defaultdict(list)
    for r in kept:
        by_batch[r[1]].append(r)
    live, mark = [], None
    for b in sorted(by_batch):
        for r in by_batch[b]:
            if mark is None or mark < 3600 * (r[2] // 3600 + 1):
                live.append(r)
        top = max(r[2] for r in by_batch[b])
        mark = top if mark is None else max(mark, top)
    return live


COLS = "report_seq long, batch_id long, time long, vid long, spd long, xway long, lane long, dir long, seg long, pos long"


def test_exit_lane_counts_and_fastest_match_python(spark):
    rng = random.Random(11)
    for _ in range(3):
        rows = _random_reports(rng, 400)
        df = spark.createDataFrame(rows, COLS)

        groups = defaultdict(list)
        for r in _python_live(rows, lambda r: r[6] == 4):
            groups[(r[2] // 3600, r[5])].append(r)
        want = sorted((min(g, key=lambda r: (r[1], r[0]))[2], x, 4, len(g)) for (w, x), g in groups.items())
        assert sorted(map(tuple, exit_lanes.exit_lane_counts(df).collect())) == want

        hourly = defaultdict(list)
        for r in _python_live(rows, lambda r: r[8] == 52):
            hourly[(r[2] // 3600, r[3])].append(r)
        hours = []
        for (w, vid), g in hourly.items():
            first = min(g, key=lambda r: (r[1], r[0]))
            hours.append((w, (first[1], first[0]), vid, first[5], sum(r[4] for r in g) // len(g)))
        periods = defaultdict(list)
        for h in hours:
            periods[h[0] // 10].append(h)
        want = []
        for hs in periods.values():
            hs.sort(key=lambda h: (h[0], h[1]))
            best = max(hs, key=lambda h: h[4])  # first of the maxima in order
            want.append((best[2], hs[0][3], best[4]))
        assert sorted(map(tuple, segment_speeds.segment_fastest_vehicle(df).collect())) == sorted(want)


def _python_fields(line: str) -> list[str]:
    if "," not in line:
        return [line]
    pieces = line.split(",")
    while pieces and pieces[-1] == "":
        pieces.pop()
    return pieces


def test_line_fields_match_python_rule(spark):
    from laneflow.functions.fields import line_fields

    rng = random.Random(5)
    # Made-up lines of digits, commas, blanks and \r in random order.
    alphabet = list("0123,,,  \r") + ["", "ab"]
    lines = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 9))) for _ in range(2000)]
    lines += ["", ",", ",,,", "a,", ",a", "a,,b,,", "\r", ",\r"]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i long, s string")
    got = {r.i: list(r.f) for r in df.select("i", line_fields(F.col("s")).alias("f")).collect()}
    for i, s in enumerate(lines):
        assert got[i] == _python_fields(s), repr(s)
