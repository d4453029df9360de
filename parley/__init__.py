"""parley: conversation analytics for two-party chat logs, built on Spark DataFrames.

The library turns a raw customer-courier message log into one summary row per
conversation (who opened it, how fast it was answered, how much each side wrote,
when it started and ended, and the order's stage at the last message), checks
the result, publishes it to a dated data lake and keeps an inventory of that lake.

Layout:

* ``parley.functions``  column expressions (time parsing, side labels, JSON checks)
* ``parley.operators``  DataFrame -> DataFrame transformations (metrics, checks, reports)
* ``parley.sources``    readers and writers (tables, raw feeds, the lake)
* ``parley.plans``      named jobs over a folder of tables, one per published query
* ``parley.streaming``  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
