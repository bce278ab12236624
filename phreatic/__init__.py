"""Profiling, gap repair, feature engineering and tree classification for wide tables
of groundwater-well readings, written as Spark DataFrame transformations and Spark ML
pipelines that run over whole tables.

Subpackages:

* ``functions`` - Column-to-Column helpers (missing values, ranges, dates, geodesy, labels).
* ``operators`` - DataFrame-to-DataFrame operators and ML estimators (repair, features,
  profiling, sampling, time series, encoding, metrics, models).
* ``sources`` - readers and writers (parquet tables, raw delivery lines, CSV, caches).
* ``plans`` - complete jobs over a folder of tables, one function per job.
* ``streaming`` - Structured Streaming jobs over delivery lines.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
