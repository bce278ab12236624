"""Seasonal forecasts against held-back months, latest levels in any order, metrics by hand."""

from __future__ import annotations

import tempfile
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from phreatic.operators import metrics
from phreatic.operators.forecast import seasonal_forecast
from phreatic.plans import timeseries
from phreatic.schema import MEASUREMENT_DATE, STATION_CODE, TARGET
from phreatic.operators.sketches import column_sketches, merged_profile


def test_forecast_follows_the_season_and_only_the_past(spark):
    # Stations and levels made up for the test.
    rows = [("wet", date(year, month, 9), "High" if month == 1 else "Low") for year in (2020, 2021) for month in range(1, 13)]
    rows += [("new", date(2021, 12, 30), None), (None, date(2021, 1, 1), "High"), ("wet", None, "High")]
    rows += [("other", date(2021, 1, 5), "High")] * 20
    rows += [("late", date(2022, 1, 1), "Average")] * 50
    readings = spark.createDataFrame(rows, "station string, day date, level string")
    months = [date(2020, 1, 1), date(2022, 1, 1), date(2022, 7, 1)]
    found = {(r.station, r.forecast_month): r.level for r in seasonal_forecast(readings, "station", "day", "level", months).collect()}
    assert found[("wet", months[1])] == "High" and found[("wet", months[2])] == "Low"
    assert found[("new", months[1])] == "High"
    assert found[("late", months[2])] == "Average"
    assert {month for _, month in found} == set(months[1:]) and ("late", months[1]) not in found
    assert seasonal_forecast(readings.limit(0), "station", "day", "level", months).count() == 0


def test_forecast_beats_the_most_frequent_level(spark, small):
    forecasts = {
        r[STATION_CODE]: r[TARGET]
        for r in timeseries.level_forecast(spark, small).where(F.col("forecast_month") == date(2023, 12, 1)).collect()
    }
    readings = timeseries.distinct_well_readings(spark, small)
    held_back = readings.where(F.col(MEASUREMENT_DATE).startswith("2023-12") & F.col(TARGET).isNotNull())
    known = [(forecasts[r[0]], r[1]) for r in held_back.select(STATION_CODE, TARGET).collect() if r[0] in forecasts]
    hits = sum(expected == level for expected, level in known)
    assert len(known) >= 50 and hits > 1.3 * max(Counter(level for _, level in known).values())


def test_report_by_hand_reads_its_input_once(spark):
    pairs = [("a", "a"), ("a", "b"), ("b", "b"), ("c", "b"), (None, "a"), ("a", None)]
    confusion = metrics.confusion_counts(spark.createDataFrame(pairs, "t string, p string"), "t", "p")
    cells = {(r.true_category, r.predicted_category): r.n_rows for r in confusion.collect()}
    assert len(cells) == 9 and sum(cells.values()) == 4 and cells["c", "b"] == 1 and cells["c", "c"] == 0
    report = metrics.classification_report(confusion)
    rows = {r.class_label: r for r in report.collect()}
    assert [round(rows[c].f1, 12) for c in "abc"] == [round(2 / 3, 12), 0.5, 0.0]
    assert rows["macro avg"].f1 == pytest.approx(7 / 18) and rows["weighted avg"].f1 == pytest.approx(11 / 24)
    assert rows["a"].precision == 1 and rows["a"].recall == 0.5 and rows["weighted avg"].support == 4
    plan = report._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("LogicalRDD") + plan.count("LocalRelation") == 1


def test_merged_sketches_stay_within_their_error(spark):
    rows = spark.range(60_000).select(
        (F.col("id") % 7).alias("part"),
        F.when(F.col("id") % 3 > 0, F.col("id") * 1.0).alias("number"),
        F.concat(F.lit("t"), F.col("id") % 10_000).alias("text"),
        F.lit(None).cast("double").alias("nothing"),
    )
    sketches = column_sketches(rows, "part", ["number", "text", "nothing"])
    profile = {r.column_name: r for r in merged_profile(sketches).collect()}
    number, text, nothing = profile["number"], profile["text"], profile["nothing"]
    assert (number.n_rows, number.n_missing, number.minimum, number.maximum) == (60_000, 20_000, 1.0, 59_999.0)
    for name, rank in (("first_quartile", 0.25), ("median", 0.5), ("third_quartile", 0.75)):
        assert abs(number[name] / 60_000 - rank) < 0.02
    assert abs(number.n_distinct - 40_000) < 40_000 * 0.06 and abs(text.n_distinct - 10_000) < 10_000 * 0.06
    assert text.median is None and (nothing.n_missing, nothing.n_distinct, nothing.median) == (60_000, 0, None)
    some = merged_profile(sketches.where("part < 2")).where("column_name = 'text'").first()
    assert some.n_rows == rows.where("part < 2").count()
