"""Transit ridership and walk-access analytics on Spark.

The package classifies hourly ridership by time of day and commute pattern,
compares ferry and subway use, builds census tract profiles from home-to-work
job flows, and measures the land, residents and jobs within walking reach of
each stop. Every job is a composition of DataFrame operators:

* ``sources``    declared-schema readers and writers (Parquet, CSV, layers)
* ``functions``  column expressions (time parsing, period bands, geometry)
* ``operators``  DataFrame -> DataFrame building blocks
* ``plans``      end-to-end jobs that read a folder of tables
* ``streaming``  incremental loads and running totals with Structured Streaming
"""

__version__ = "0.1.0"
