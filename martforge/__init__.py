"""martforge: a sales data-mart loader built on Spark DataFrames.

The library extracts orders, customers, products, resellers and salespeople
from normalised order-entry tables, types and cleans them, and loads a star
schema (Type 1 and Type 2 dimensions, a date dimension, internet and reseller
sales facts) with bookmark-driven incremental runs that are safe to rerun,
an audit row per process and integrity checks.

Layout:

* ``functions``  column expressions (normalisers, keys, names)
* ``sources``    source tables, scans, CSV interchange and staging
* ``operators``  extracts, dimensions, keys, facts, checks, reports
* ``plans``      the mart store, load control and the whole load
* ``streaming``  Structured Streaming versions of the fact and header loads
* ``jobs``       ready-made jobs that take ``(spark, source_dir)``
"""

__version__ = "0.1.0"
