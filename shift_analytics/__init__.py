"""Warehouse productivity and downtime analytics on Spark.

From a log of timestamped warehouse movements the library computes, per worker
and batch (an export file, a site-day, an uploaded report file or the whole
log), counts by activity and by clock hour, shift start, finish and span, a
movements-per-hour KPI, and the idle gaps between movements that exceed a
tolerance. Every step is a DataFrame transformation built from native Spark
expressions, so one job reports on any number of days, sites and files.

Subpackages:

* ``functions`` -- column expressions (time parsing and formatting, CSV fields).
* ``sources`` -- reading and landing the movement log and uploaded CSV lines,
  and writing report tables.
* ``operators`` -- composable steps: counted rows, timelines, gaps, downtime.
* ``plans`` -- the report pipelines and analytic rollups built from them.
* ``streaming`` -- incremental versions of the daily reports.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
