"""Stored features follow the readings they were made from."""

from __future__ import annotations

import pytest
from phreatic.plans import modeling


def test_feature_cache_is_rebuilt_when_the_readings_change(spark, tiny, tmp_path):
    path = f"{tmp_path}/well_readings.parquet"
    readings = spark.read.parquet(f"{tiny}/well_readings.parquet")
    readings.write.parquet(path)
    whole = modeling.feature_cache_build(spark, str(tmp_path)).count()
    assert modeling.feature_cache_build(spark, str(tmp_path)).count() == whole
    readings.where("row_index % 2 = 0").write.mode("overwrite").parquet(path)
    expected = readings.where("row_index % 2 = 0 AND piezo_groundwater_level_category IS NOT NULL")
    half = modeling.feature_cache_build(spark, str(tmp_path)).count()
    assert half == expected.select("row_index").distinct().count() < whole
