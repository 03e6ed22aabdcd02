"""tillroll: retail purchase analytics on Apache Spark.

The library turns raw purchase feeds into the numbers a merchandising team
asks for: cleaned and typed purchase rows, data-quality profiles, outlier
flags, headline KPIs, revenue breakdowns, customer segments, lifetime value,
churn risk, dashboard selections and report tables.

Every analytical operator is a lazy ``DataFrame -> DataFrame`` function built
from Spark's own expressions, so Catalyst prunes columns, pushes filters into
the Parquet scan and plans partial aggregation before each shuffle.  Nothing is
collected to the driver; the same code runs on ``local[*]`` and on a cluster.

Layout:

* ``sources``    reading purchase tables and raw CSV drop files
* ``functions``  column expressions shared by several operators
* ``operators``  the analytical operators (profiling, statistics, KPIs, ...)
* ``plans``      multi-step batch jobs that write tables (report, publish, upsert)
* ``streaming``  Structured Streaming jobs that keep results current
* ``tasks``      runnable jobs of ``(spark, data_dir)`` over a folder of tables
"""

__version__ = "0.1.0"
