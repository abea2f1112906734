"""staylake: hotel reservation and revenue analytics on Spark.

The package turns a property-management system's nested feeds (reservations,
folios, group blocks, till sales) and a handful of reference lists into
reporting tables: a classified revenue ledger, per-day stay facts, on-the-books
snapshots, occupancy, currency-converted revenue and booking-pace reports.

Layout:

* ``sources``   -- declared schemas and readers for the feeds and reference lists,
                  JSON landing.
* ``functions`` -- Column-level rules (code maps, business dates, name cleaning).
* ``operators`` -- DataFrame -> DataFrame building blocks (newest version, stay
                  expansion, ledger lines, classification, keyed merges).
* ``plans``     -- end-to-end tables and reports built from the operators.
* ``streaming`` -- Structured Streaming ingestion of the same feeds.
* ``jobs``      -- one ``(spark, base_dir) -> DataFrame`` entry point per table or
                  report, reading ``<base_dir>/<table>.parquet``.
"""

import sys

from pyspark import cloudpickle

# Functions that run inside tasks (Pandas UDF bodies, transports) are shipped
# by value, so executors need only PySpark and its Python dependencies, not an
# installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["jobs"]
