"""deedflow: property-sale analytics on Spark.

The package turns pipe-delimited yearly files of property transfers into a
typed staging view, a residential transactions fact, municipality-by-year
price statistics, data-quality checks and market reports.  Every step is a
DataFrame-to-DataFrame function built from Spark SQL expressions, so the same
code runs on a laptop session and on a large cluster.

Layout:

* ``functions``  column expressions: null tokens, French numbers and dates,
  header names, labels, exact rounding.
* ``sources``    delivered files: routing, header normalisation, delimited
  line splitting, CSV extracts, table folders.
* ``operators``  staging, marts, distributed exact quantiles, reports,
  quality checks and profiling.
* ``plans``      end-to-end jobs that write tables: loading, refreshing and
  publishing the marts, appending a period, applying corrections.
* ``streaming``  Structured Streaming versions of the landing load and of the
  municipality-year statistics.
* ``jobs``       one function per named job, taking ``(spark, tables_dir)``.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
