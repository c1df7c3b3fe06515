"""etalens: delivery-ETA analytics as Spark DataFrame jobs.

The package cleans a platform's order export, derives timing, calendar, load
and courier-utilisation features, loads a typed warehouse table and reports
how well promised arrival times hold up.  Every operator is a function from
DataFrame to DataFrame built from Spark's own functions, so the same code runs
on a laptop and on a cluster.

Layout:

* ``etalens.functions``  - Column expressions and aggregate metrics.
* ``etalens.sources``    - readers and writers (CSV, Parquet tables, JDBC, the export feed).
* ``etalens.operators``  - cleaning, features, ranking, profiling, reports and KPIs.
* ``etalens.plans``      - end-to-end jobs that read the tables and run an operator.
* ``etalens.streaming``  - the export feed ingested as a stream of arriving files.
"""

__version__ = "0.1.0"
