"""vitrina: retail catalogue, product search and order analytics on Apache Spark.

The package turns raw relational sales and inventory tables, a catalogue
export, product text vectors, search requests, shopping-session action logs
and stored order records into analytical tables, using the DataFrame API so
that Catalyst plans every job.

Layout:

* ``sources``    readers and writers with declared schemas (Parquet, CSV, JDBC,
  JSON manifests, the vector store).
* ``functions``  column expressions shared by the operators (rounding rules,
  title-casing, percent-encoding, number formatting, vector arithmetic).
* ``operators``  ``DataFrame -> DataFrame`` building blocks, grouped by area.
* ``plans``      whole jobs: each public function takes ``(spark, base)``,
  where ``base`` is the folder holding the input tables, and returns a
  DataFrame.
* ``streaming``  Structured Streaming versions of the search, session and
  order-statistics jobs.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Send this package's functions to Python workers by value.

    Executors then need no copy of the package installed: functions used in
    pandas UDFs travel with the task.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
