"""laneflow: expressway traffic analytics on Apache Spark.

Vehicle position reports (time, vehicle, speed, expressway, lane, direction,
segment) are turned into exit-lane counts, speeding reports, per-vehicle
segment speeds and fastest-vehicle rollups over event-time windows.  Every
query is a DataFrame transformation built from Spark's own operators, so the
same code runs on a laptop and on a large cluster; the streaming variants run
the same aggregation steps inside Structured Streaming micro-batches.

Layout:

* ``sources``   -- table readers, landed text files, CSV/table sinks
* ``functions`` -- column expressions: field parsing, arrival order, flags
* ``operators`` -- reusable DataFrame steps: dedup, lateness, aggregates
* ``plans``     -- the queries, one function per result
* ``streaming`` -- micro-batch runners with checkpointed state, live
  queries on Spark's watermark, line ingest, run-by-run upsert
* ``cli``       -- ``spark-submit`` entry point taking a job's raw flags
"""

__version__ = "0.1.0"
