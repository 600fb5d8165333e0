"""Quiet-time analytics for room sensors on Spark.

Sensors report temperature and sound with a wall-clock timestamp.  The jobs in
this package profile sound by hour of day, score fixed-width time bins of each
day, pick each day's best bin, learn how that bin moves from day to day, and
forecast quiet hours for the coming days.  Everything is a lazy
DataFrame-to-DataFrame function built from Spark's own expressions, so the same
code runs on a laptop-sized folder or a cluster-sized history.

Layout:

* ``functions`` - column expressions (hour, date, second of day, bin, ...).
* ``operators`` - DataFrame transformations (profiles, bins, forecasts, ...).
* ``sources``   - readers and writers (catalog tables, JDBC, Parquet).
* ``plans``     - runnable jobs that read named tables from a folder.
* ``streaming`` - Structured Streaming and incremental jobs.
"""

__version__ = "0.1.0"
