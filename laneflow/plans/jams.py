"""Traffic jams: unbroken periods of slow traffic on a segment.

Reports are folded to a row per vehicle, segment and five minutes.  From these
come the slow intervals, whose runs are the jams, and the vehicles of each jam.
Both uses share one read of the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from laneflow.functions.arrival import windows_passed
from laneflow.operators.dedup import distinct_reports
from laneflow.sources.tables import read_position_reports

INTERVAL_S = 300
SLOW_MPH = 40
ROAD = ["xway", "dir", "seg"]


def traffic_jams(reports: DataFrame, slow_mph: int = SLOW_MPH, interval_s: int = INTERVAL_S) -> DataFrame:
    """One row per jam: a longest run of intervals with a mean speed below ``slow_mph``.

    An interval without reports ends a jam.
    """
    kept = distinct_reports(reports.select("report_seq", "time", "vid", "spd", *ROAD))
    vehicles = kept.groupBy(*ROAD, windows_passed("time", interval_s).alias("slot"), "vid").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("spd").cast("decimal(20,0)")).alias("speeds")
    )
    slots = vehicles.groupBy(*ROAD, "slot").agg(F.sum("n").alias("total"), F.sum("speeds").alias("sum"))
    slow = slots.where(F.col("sum") < slow_mph * F.col("total"))
    # Consecutive slots have the same difference to their rank.
    rank = F.row_number().over(Window.partitionBy(*ROAD).orderBy("slot"))
    jams = slow.select(*ROAD, "slot", (F.col("slot") - rank).alias("jam"))
    per_vehicle = vehicles.join(jams, [*ROAD, "slot"]).groupBy(*ROAD, "jam", "vid").agg(
        F.min("slot").alias("first"), F.max("slot").alias("last"), F.sum("n").alias("n"), F.sum("speeds").alias("speeds")
    )
    return per_vehicle.groupBy(*ROAD, "jam").agg(
        (F.min("first") * interval_s).alias("start_time"),
        ((F.max("last") + 1) * interval_s).alias("end_time"),
        F.sum("n").alias("n_reports"),
        F.count(F.lit(1)).alias("n_vehicles"),
        (F.sum("speeds").cast("double") / F.sum("n")).alias("avg_speed"),
    ).drop("jam")


def traffic_jams_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic_jams(read_position_reports(spark, tables_dir))


# Reference SQL (DuckDB) over a view position_reports.
TRAFFIC_JAMS_SQL = """
WITH r AS (SELECT DISTINCT *, "time" // 300 AS slot FROM position_reports),
slow AS (SELECT xway, dir, seg, slot FROM r GROUP BY ALL HAVING avg(spd) < 40),
jams AS (SELECT *, slot - row_number() OVER (PARTITION BY xway, dir, seg ORDER BY slot) AS jam FROM slow)
SELECT xway, dir, seg, 300 * min(slot) AS start_time, 300 * (max(slot) + 1) AS end_time,
       count(*) AS n_reports, count(DISTINCT vid) AS n_vehicles, avg(spd) AS avg_speed
FROM r JOIN jams USING (xway, dir, seg, slot)
GROUP BY xway, dir, seg, jam
"""
