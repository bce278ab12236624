"""Values where rounding, overflow, sorting or emptiness could change a result."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from phreatic.operators.encode import vocabulary
from phreatic.operators.profile import correlation_pairs
from phreatic.plans import profiling


def test_correlation_far_from_zero(spark):
    rows = [(1e8 + i, 1e8 + 2 * i, 5.0, 1e6 + (i * 7) % 11, None if i else 1.0) for i in range(50)]
    table = spark.createDataFrame(rows, "a double, b double, constant double, c double, single double")
    r = {(row.column_a, row.column_b): row.r for row in correlation_pairs(table, table.columns).collect()}
    assert math.isclose(r["a", "b"], 1, abs_tol=1e-12) and r["a", "a"] == 1
    small = table.select((F.col("a") - 1e8).alias("a"), (F.col("c") - 1e6).alias("c"))
    assert math.isclose(r["a", "c"], small.corr("a", "c"), abs_tol=1e-9)
    assert r["a", "constant"] is None and r["constant", "constant"] is None and r["single", "a"] is None


def test_labels_sort_by_code_point(spark):
    table = spark.createDataFrame([("\U0001f600",), ("～",), ("a",), (None,)], "label string")
    assert vocabulary(table, "label") == ["a", "～", "\U0001f600"]


def test_a_measure_without_readings_counts_zero(spark, tiny, tmp_path):
    readings = spark.read.parquet(f"{tiny}/well_readings.parquet").where("piezo_continuity_code = 2")
    readings.write.parquet(f"{tmp_path}/well_readings.parquet")
    counts = {r.measure: r.n_distinct for r in profiling.distinct_counts(spark, str(tmp_path)).collect()}
    assert len(counts) == 4 and counts["measurement_dates_continuity_1"] == 0 < counts["measurement_dates"]
