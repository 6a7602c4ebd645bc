"""Whole jobs. Each public function takes ``(spark, base)``, where ``base`` is
the folder holding the input tables as ``<name>.parquet``, and returns a
DataFrame."""
