"""Forecasts of a station's level category for a coming month, from the seasons of its past.

Groundwater follows the year, so a station's readings of the same calendar month count most and
those of the months next to it a fifth. A station with little history leans on all its readings and,
behind them, on what all stations show in that season.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Weight of a reading by the months between its place in the year and the forecast's; others 0.
SEASON_WEIGHTS = {0: 1.0, 1: 0.2}
#: Readings that a station's overall record and that of all stations behind it are worth.
STATION_PRIOR = 1.0
OVERALL_PRIOR = 5.0


def seasonal_forecast(readings: DataFrame, station: str, day: str, level: str, months: Sequence[date]) -> DataFrame:
    """The level expected of each station in each of ``months`` (first days): station, forecast_month, level.

    Only readings dated before a month shape its forecasts. Every station read before it gets one,
    without any level of its own too; a month before the first known level has none. Readings
    without a station or day are left out. Levels are few: each row holds them all.
    """
    monthly = readings.where(F.col(station).isNotNull() & F.col(day).isNotNull()).groupBy(
        F.col(station).alias("station"), F.trunc(day, "month").alias("month"), F.col(level).alias("level")
    )
    asked = F.explode(F.array(*map(F.lit, months))).alias("forecast_month")
    past = monthly.agg(F.count("*").alias("n")).select("*", asked).where("month < forecast_month")
    later = F.pmod(F.months_between("forecast_month", "month").cast("int"), F.lit(12))
    weights = F.create_map(*[F.lit(x) for pair in SEASON_WEIGHTS.items() for x in pair])
    weight = F.coalesce(F.try_element_at(weights, F.least(later, 12 - later)), F.lit(0.0))
    records = past.groupBy("forecast_month", "station", "level").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * weight).alias("seasonal")
    )
    # One row a forecast month, so it can always be broadcast.
    overall = (
        records.where(F.col("level").isNotNull())
        .groupBy("forecast_month", "level")
        .agg(F.sum("n").alias("n"), F.sum("seasonal").alias("seasonal"))
        .groupBy("forecast_month")
        .agg(
            F.collect_list(F.struct("level", "n", "seasonal")).alias("levels"),
            F.sum("n").alias("all_n"),
            F.sum("seasonal").alias("all_seasonal"),
        )
    )
    known = F.when(F.col("level").isNotNull(), F.struct("level", F.struct("n", "seasonal")))
    stations = records.groupBy("forecast_month", "station").agg(
        F.map_from_entries(F.collect_list(known)).alias("own"), F.sum(F.when(known.isNotNull(), F.col("n"))).alias("own_n")
    )

    def expected(entry):
        own = F.try_element_at("own", entry["level"])
        share = (entry["seasonal"] + OVERALL_PRIOR * entry["n"] / F.col("all_n")) / (F.col("all_seasonal") + OVERALL_PRIOR)
        usual = (F.coalesce(own["n"], F.lit(0)) + OVERALL_PRIOR * share) / (F.coalesce("own_n", F.lit(0)) + OVERALL_PRIOR)
        return F.struct(
            (F.coalesce(own["seasonal"], F.lit(0.0)) + STATION_PRIOR * usual).alias("score"), entry["level"].alias("level")
        )

    best = F.array_max(F.transform("levels", expected))["level"]
    return stations.join(F.broadcast(overall), "forecast_month").select(
        F.col("station").alias(station), "forecast_month", best.alias(level)
    )
