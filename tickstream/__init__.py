"""tickstream: market price-feed analytics on Apache Spark.

Raw exchange frames are decoded into tick and capture tables, captures are
collected into per-ticker event-time windows with a grace period for late data,
and windows are merged into market-wide snapshots.  Every step is a
``DataFrame -> DataFrame`` function built from Spark SQL expressions, so the
same code serves batch history and Structured Streaming.

Sub-packages:

* ``functions`` - column expressions (payload cutting, key times, labels, wire
  decoding).
* ``sources``   - readers and writers for keyed logs, recorded frame files and
  the JSON wire forms of captures, windows and snapshots.
* ``operators`` - table operators: frame validation and decoding, event time,
  lateness, ordered list collection, snapshots, sampling.
* ``plans``     - the pipelines and reports, as jobs over a folder of tables.
* ``streaming`` - the same pipelines as Structured Streaming queries.

All times are UTC; jobs pin ``spark.sql.session.timeZone`` to UTC.
"""

__version__ = "0.1.0"
