"""Road-congestion analytics on Spark.

Jam observations (street, severity level, length, polyline, publication time)
are cleaned, mapped to readable street names, deduplicated, bucketed to
5- or 30-minute local slots and turned into congestion profiles: kilometres of
jams by time of day for a period, severity category, street and day type.
Live feed documents are ingested with Structured Streaming into a 5-minute
live log and a latest-map snapshot, and compared with published baselines.

Layout:

* ``sources``    -- table readers with explicit schemas, feed document parsing
* ``functions``  -- column expressions (local time, half-even bucketing, GeoJSON)
* ``operators``  -- DataFrame -> DataFrame building blocks (clean, base, profile ...)
* ``streaming``  -- Structured Streaming jobs over landed feed documents
* ``jobs``       -- batch jobs that write stored tables (base load, upserts)
* ``plans``      -- named queries taking ``(spark, data_dir)``
"""

__version__ = "0.1.0"
