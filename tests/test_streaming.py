"""Streaming runs equal the batch queries, across a restart and a replayed micro-batch."""

from __future__ import annotations

import os

from laneflow.plans import exit_lanes, segment_speeds, speeding
from laneflow.streaming import reports as streams
from laneflow.streaming.ingest import LineIngest, line_stream, run_ingest
from laneflow.streaming import upsert
from laneflow.streaming.windows import BatchOrderedWindows, run_available
from tests.conftest import data_dir

COLS = "report_seq long, batch_id long, time long, vid long, spd long, xway long, lane long, dir long, seg long, pos long"


def _stage(spark, reports, folder, lo, hi, index):
    path = f"{folder}/part-{index:03d}"
    reports.where(reports.batch_id.between(lo, hi)).coalesce(1).write.parquet(path)
    for entry in os.scandir(path):
        os.utime(entry.path, (1_000 + index, 1_000 + index))


def _restarted(spark, scratch, reports, spec_factory, ranges):
    landed, job, ckpt = f"{scratch}/landed", f"{scratch}/job", f"{scratch}/ckpt"
    half = len(ranges) // 2
    for i, (lo, hi) in enumerate(ranges[:half]):
        _stage(spark, reports, landed, lo, hi, i)
    first = BatchOrderedWindows(spark, job, spec_factory())
    run_available(spark, streams.report_stream(spark, f"{landed}/*/*.parquet"), first, ckpt)
    for i, (lo, hi) in enumerate(ranges[half:], start=half):
        _stage(spark, reports, landed, lo, hi, i)
    second = BatchOrderedWindows(spark, job, spec_factory())
    run_available(spark, streams.report_stream(spark, f"{landed}/*/*.parquet"), second, ckpt)
    second.flush()
    second.flush()  # a second flush is a no-op
    return second


def _rows(df):
    return sorted(map(tuple, df.collect()))


def test_segment_stream_equals_batch_after_restart(spark, scratch):
    reports = spark.read.parquet(f"{data_dir('sf0.001')}/position_reports.parquet")
    ranges = [(0, 400), (401, 900), (901, 1500), (1501, 10**9)]
    handler = _restarted(spark, scratch, reports, streams.segment_spec, ranges)
    assert _rows(handler.read_output(streams.SEGMENT_SCHEMA, "hourly")) == _rows(
        segment_speeds.segment_vehicle_speeds(reports))
    assert _rows(handler.read_output(streams.SEGMENT_SCHEMA, "fastest")) == _rows(
        segment_speeds.segment_fastest_vehicle(reports))


def test_speeding_stream_equals_batch_and_replay_is_ignored(spark, scratch):
    reports = spark.read.parquet(f"{data_dir('odd')}/position_reports.parquet")
    ranges = [(0, 700), (701, 1400), (1401, 10**9)]
    handler = _restarted(spark, scratch, reports, streams.speeding_spec, ranges)
    before = _rows(handler.read_output(streams.SPEEDING_SCHEMA))
    handler(reports.limit(10), 0)  # a replayed, already committed micro-batch writes nothing
    assert _rows(handler.read_output(streams.SPEEDING_SCHEMA)) == before == _rows(speeding.speeding_report(reports))


def test_exit_lane_stream_without_flush_keeps_last_hour_open(spark, scratch):
    reports = spark.read.parquet(f"{data_dir('sf0.001')}/position_reports.parquet")
    landed = f"{scratch}/landed"
    _stage(spark, reports, landed, 0, 10**9, 0)
    handler = BatchOrderedWindows(spark, f"{scratch}/job", streams.exit_lane_spec())
    run_available(spark, streams.report_stream(spark, f"{landed}/*/*.parquet"), handler, f"{scratch}/ckpt")
    partial = _rows(handler.read_output(streams.EXIT_LANE_SCHEMA))
    handler.flush()
    full = _rows(handler.read_output(streams.EXIT_LANE_SCHEMA))
    assert len(partial) < len(full) and full == _rows(exit_lanes.exit_lane_counts(reports))


def test_line_ingest_exactly_once(spark, scratch):
    lines = spark.read.parquet(f"{data_dir('sf0.001')}/report_lines.parquet")
    landed = f"{scratch}/landed"
    names = sorted(r.file_name for r in lines.select("file_name").distinct().collect())
    cut = names[len(names) // 2]
    for i, cond in enumerate([lines.file_name < cut, lines.file_name >= cut]):
        lines.where(cond).coalesce(1).write.parquet(f"{landed}/part-{i}")
        for entry in os.scandir(f"{landed}/part-{i}"):
            os.utime(entry.path, (1_000 + i, 1_000 + i))
        handler = LineIngest(spark, f"{scratch}/job")
        run_ingest(line_stream(spark, f"{landed}/*/*.parquet"), handler, f"{scratch}/ckpt")
    from laneflow.plans.ingest import decode_report_lines, report_line_rejects

    assert _rows(handler.reports()) == _rows(decode_report_lines(lines))
    assert _rows(handler.quarantine()) == _rows(report_line_rejects(lines))


def test_upserts_equal_backfills(spark, scratch):
    reports = spark.read.parquet(f"{data_dir('odd')}/position_reports.parquet")
    cases = [(upsert.exit_lane_query(), exit_lanes.exit_lane_counts_backfill), (upsert.speeding_query(), speeding.speeding_report_backfill)]
    for i, (query, recomputed) in enumerate(cases):
        table = upsert.WindowTable(spark, f"{scratch}/table{i}", query)
        found = upsert.merge_in_runs(table, reports, n_runs=3)
        assert _rows(found) == _rows(recomputed(reports).select(found.columns))


def test_speeding_windows_change_and_go(spark, scratch):
    """A late report ends a window's only speeding; untouched windows are not written again."""
    def reports(*rows):
        return spark.createDataFrame([(seq, batch, time, vid, spd, 0, 1, 0, 52, None) for seq, batch, time, vid, spd in rows], COLS)

    table = upsert.WindowTable(spark, f"{scratch}/table", upsert.speeding_query())
    assert table.current().collect() == []
    first = reports((1, 0, 10, 7, 70), (2, 0, 3700, 8, 90))
    assert table.merge_run("a", first)
    assert _rows(table.current()) == [(0, 10, 1, [7]), (3600, 3700, 1, [8])]
    assert table.merge_run("b", reports((3, 1, 20, 7, 30), (2, 0, 3700, 8, 90)))  # the last one is a copy
    assert _rows(table.current()) == [(3600, 3700, 1, [8])]
    written = spark.read.parquet(table.log.version_folder("results", *table.log.committed()[-1]))
    assert [r.of_window for r in written.select("of_window").distinct().collect()] == [0]
    assert not table.merge_run("a", first)  # repeated after a later run
    assert table.merge_run("c", reports((4, 2, 30, 7, 100)))
    assert _rows(table.current()) == [(0, 10, 1, [7]), (3600, 3700, 1, [8])]


class _DiesBeforeCommit(BatchOrderedWindows):
    """Fails one micro-batch after writing its outputs, before committing it."""

    def __init__(self, *args, die_at: int):
        super().__init__(*args)
        self.die_at = die_at

    def __call__(self, batch, epoch_id):
        if epoch_id == self.die_at:
            log = self.log
            commit = log.commit
            log.commit = lambda *a, **k: (_ for _ in ()).throw(RuntimeError("lost before commit"))
            try:
                super().__call__(batch, epoch_id)
            finally:
                log.commit = commit
        else:
            super().__call__(batch, epoch_id)


def test_crash_before_commit_then_restart_gives_exact_result(spark, scratch):
    import pytest

    reports = spark.read.parquet(f"{data_dir('sf0.001')}/position_reports.parquet")
    landed, job, ckpt = f"{scratch}/landed", f"{scratch}/job", f"{scratch}/ckpt"
    for i, (lo, hi) in enumerate([(0, 500), (501, 1000), (1001, 1500), (1501, 10**9)]):
        _stage(spark, reports, landed, lo, hi, i)
    dying = _DiesBeforeCommit(spark, job, streams.exit_lane_spec(), die_at=2)
    with pytest.raises(Exception):
        run_available(spark, streams.report_stream(spark, f"{landed}/*/*.parquet"), dying, ckpt)
    again = BatchOrderedWindows(spark, job, streams.exit_lane_spec())
    run_available(spark, streams.report_stream(spark, f"{landed}/*/*.parquet"), again, ckpt)
    again.flush()
    assert _rows(again.read_output(streams.EXIT_LANE_SCHEMA)) == _rows(exit_lanes.exit_lane_counts(reports))


def test_any_split_into_micro_batches_gives_the_batch_result(spark, scratch):
    """Cuts fall inside arrival batches too, and between a report and its copy."""
    import random

    table = spark.read.parquet(f"{data_dir('odd')}/position_reports.parquet")
    rng = random.Random(3)
    rows = sorted(table.collect(), key=lambda r: (r.batch_id, rng.random()))
    reports = spark.createDataFrame(rows, table.schema)
    bounds = [0, *sorted(rng.sample(range(len(rows)), 5)), len(rows)]
    cases = [
        (streams.exit_lane_spec, streams.EXIT_LANE_SCHEMA, None, exit_lanes.exit_lane_counts),
        (streams.speeding_spec, streams.SPEEDING_SCHEMA, None, speeding.speeding_report),
        (streams.segment_spec, streams.SEGMENT_SCHEMA, "fastest", segment_speeds.segment_fastest_vehicle),
    ]
    for k, (spec, schema, kind, batch_query) in enumerate(cases):
        handler = BatchOrderedWindows(spark, f"{scratch}/job{k}", spec())
        for epoch, (lo, hi) in enumerate(zip(bounds, bounds[1:])):
            handler(spark.createDataFrame(rows[lo:hi], table.schema), epoch)
        handler.flush()
        assert _rows(handler.read_output(schema, kind)) == _rows(batch_query(reports))


def test_one_batch_over_two_micro_batches(spark, scratch):
    """A batch's own reports never close its windows, and copies count once."""
    closer, timely = (1, 5, 3700, 1, 50, 0, 4, 0, 52, None), (2, 5, 10, 1, 50, 0, 4, 0, 52, None)
    handler = BatchOrderedWindows(spark, f"{scratch}/job", streams.exit_lane_spec())
    handler(spark.createDataFrame([closer], COLS), 0)
    handler(spark.createDataFrame([timely, closer], COLS), 1)
    handler.flush()
    assert _rows(handler.read_output(streams.EXIT_LANE_SCHEMA)) == [(10, 0, 4, 1), (3700, 0, 4, 1)]


def test_live_counts_keep_reports_whose_hour_is_open(spark, scratch):
    from laneflow.streaming.live import exit_lane_counts_live, start_csv

    times = [1000, 3000, 2000, 500, 7300]  # out of order within the hour; the last one closes it
    for i, t in enumerate(times):
        _stage(spark, spark.createDataFrame([(i, i, t, 1, 50, 0, 4, 0, 52, None)], COLS), f"{scratch}/landed", 0, 99, i)
        feed = streams.report_stream(spark, f"{scratch}/landed/*/*.parquet")
        start_csv(exit_lane_counts_live(feed), f"{scratch}/out", f"{scratch}/ckpt", available_now=True).awaitTermination()
    assert _rows(spark.read.schema(streams.EXIT_LANE_SCHEMA).csv(f"{scratch}/out")) == [(1000, 0, 4, 4)]


def test_live_state_has_a_few_partitions_a_core(spark, scratch):
    from laneflow.streaming.live import exit_lane_counts_live, start_csv

    most = 2 * spark.sparkContext.defaultParallelism
    configured = spark.conf.get("spark.sql.shuffle.partitions")
    _stage(spark, spark.createDataFrame([(1, 1, 10, 1, 50, 0, 4, 0, 52, None)], COLS), f"{scratch}/landed", 0, 99, 0)
    live = exit_lane_counts_live(streams.report_stream(spark, f"{scratch}/landed/*/*.parquet"))
    try:
        spark.conf.set("spark.sql.shuffle.partitions", str(most + 5))
        query = start_csv(live, f"{scratch}/out", f"{scratch}/ckpt", available_now=True)
        assert spark.conf.get("spark.sql.shuffle.partitions") == str(most + 5)
        query.awaitTermination()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", configured)
    assert {s["numShufflePartitions"] for s in query.lastProgress["stateOperators"]} == {most}


def test_live_counts_never_below_the_exact_rule(spark, scratch):
    from laneflow.streaming.live import exit_lane_counts_live, start_csv

    reports = spark.read.parquet(f"{data_dir('sf0.001')}/position_reports.parquet")
    landed = f"{scratch}/landed"
    for i, (lo, hi) in enumerate([(0, 400), (401, 800), (801, 1200), (1201, 10**9)]):
        _stage(spark, reports, landed, lo, hi, i)
    live = exit_lane_counts_live(streams.report_stream(spark, f"{landed}/*/*.parquet"))
    start_csv(live, f"{scratch}/out", f"{scratch}/ckpt", available_now=True).awaitTermination()
    got = spark.read.schema(streams.EXIT_LANE_SCHEMA).csv(f"{scratch}/out").collect()
    exact = {(r.first_time // 3600, r.xway): r.n_reports for r in exit_lanes.exit_lane_counts(reports).collect()}
    assert got
    for r in got:
        key = (r.first_time // 3600, r.xway)
        if key in exact:
            assert r.n_reports >= exact[key]


def test_live_chained_windows_equal_exact_results_on_timely_input(spark, scratch):
    """Without late reports the live results are the exact ones minus still-open windows."""
    from laneflow.streaming import live as live_mod
    from laneflow.streaming.live import start_csv

    reports = spark.read.parquet(f"{data_dir('sf0.001')}/position_reports.parquet")
    # Keep only reports that arrive in time order, so no report is late under any rule.
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    order = Window.orderBy("batch_id", "report_seq").rowsBetween(Window.unboundedPreceding, -1)
    timely = reports.withColumn("_prev", F.max("time").over(order)).where(
        F.col("_prev").isNull() | (F.col("time") >= F.col("_prev"))
    ).drop("_prev")
    landed = f"{scratch}/landed"
    for i, (lo, hi) in enumerate([(0, 600), (601, 1200), (1201, 10**9)]):
        _stage(spark, timely, landed, lo, hi, i)
    src = f"{landed}/*/*.parquet"
    cases = [
        (live_mod.speeding_report_live, speeding.speeding_report, streams.SPEEDING_SCHEMA),
        (live_mod.segment_speeds_live, segment_speeds.segment_vehicle_speeds, streams.SEGMENT_SCHEMA),
        (live_mod.segment_fastest_live, segment_speeds.segment_fastest_vehicle, streams.SEGMENT_SCHEMA),
    ]
    for k, (live_query, exact_query, schema) in enumerate(cases):
        out = f"{scratch}/out{k}"
        query = start_csv(live_query(streams.report_stream(spark, src)), out, f"{scratch}/ck{k}", available_now=True)
        query.awaitTermination()
        got = _rows(spark.read.schema(schema).csv(out))
        exact = _rows(exact_query(timely))
        assert got and len(got) <= len(exact)
        remaining = list(exact)
        for row in got:
            remaining.remove(row)  # every live row is an exact row


def test_upsert_run_without_exit_lane_reports(spark, scratch):
    cols = COLS
    table = upsert.WindowTable(spark, f"{scratch}/table", upsert.exit_lane_query())
    first = spark.createDataFrame([(1, 0, 10, 1, 50, 0, 4, 0, 52, None)], cols)
    empty = spark.createDataFrame([(2, 1, 20, 1, 50, 0, 1, 0, 52, None)], cols)
    late = spark.createDataFrame([(3, 2, 30, 2, 50, 0, 4, 0, 52, None), (1, 2, 10, 1, 50, 0, 4, 0, 52, None)], cols)
    assert table.merge_run("a", first) and table.merge_run("b", empty) and table.merge_run("c", late)
    assert not table.merge_run("c", late)
    assert [tuple(r) for r in table.current().collect()] == [(0, 0, 10, 4, 2)]


def test_upsert_retries_an_earlier_range_after_a_later_one(spark, scratch):
    table = upsert.WindowTable(spark, f"{scratch}/table", upsert.exit_lane_query())
    earlier = spark.createDataFrame([(1, 0, 10, 1, 50, 0, 4, 0, 52, None)], COLS)
    later = spark.createDataFrame([(2, 1, 20, 1, 50, 0, 4, 0, 52, None)], COLS)
    assert table.merge_run("b", later) and table.merge_run("a", earlier)
    assert [tuple(r) for r in table.current().collect()] == [(0, 0, 10, 4, 2)]
