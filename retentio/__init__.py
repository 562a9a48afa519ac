"""retentio: subscription cohort-retention analytics on Apache Spark.

The package turns subscription snapshots (a start, an optional cancellation and
a plan per row) into cohort retention reports: cleaning, tenure, the 63-month
retention waterfall and its six-month rollup, retention rates by cohort and
plan, and the jobs that refresh them as catalog tables and views.  Change feeds
from a billing system are replayed in batch or in Structured Streaming.

Layout:

* ``functions``  column expressions (calendar months, plan text, sheet times)
* ``sources``    source tables, CSV snapshots, catalog tables and views
* ``operators``  DataFrame-to-DataFrame report building blocks
* ``plans``      runnable reports and the refresh job over a folder of tables
* ``streaming``  Structured Streaming jobs over the change feed
"""

__all__ = ["session"]
