"""Profiles of numbers: text columns are neither read nor shuffled."""

from __future__ import annotations

from phreatic.plans import profiling
from phreatic.schema import KEY, READINGS_SCHEMA, text_columns


def test_profiles_of_numbers_leave_text_unread(spark, tmp_path):
    names = [KEY, "meteo_rain_height", "piezo_producer_name"]
    rows = spark.createDataFrame([(1, 0.5, "a"), (1, 0.5, "a"), (2, 1.5, "b"), (3, 4.0, None)], f"{names[0]} long, {names[1]} double, {names[2]} string")
    rows.write.parquet(str(tmp_path / "well_readings.parquet"))
    described = profiling.describe_numeric(spark, str(tmp_path))
    read = described._jdf.queryExecution().sparkPlan().collectLeaves().toString()
    assert KEY in read and not [name for name in text_columns(READINGS_SCHEMA, exclude=()) if name in read]
    found = {row.column_name: row["count"] for row in described.collect()}
    assert found["meteo_rain_height"] == 3
    assert {row.column_name: row["median"] for row in profiling.column_medians(spark, str(tmp_path)).collect()} == {"meteo_rain_height": 1.5}


def test_repair_report_shuffles_readings_once(spark, tiny):
    """Both profiles and the mean depths read one stored table of distinct readings."""
    files = profiling.profile_repair_report(spark, tiny).inputFiles()
    assert files and all("/readings/" in file for file in files)
