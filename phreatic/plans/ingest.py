"""Jobs over the raw delivery lines."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from phreatic.schema import KEY, METEO_COLUMNS, READINGS_SCHEMA
from phreatic.session import shared_path
from phreatic.sources import deliveries
from phreatic.sources.csv_files import read_csv, write_csv
from phreatic.sources.tables import distinct_well_readings, read_delivery_lines


def csv_delivery_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct readings parsed from every valid delivery line."""
    return deliveries.ingest(read_delivery_lines(spark, folder))


def quarantine_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Delivery lines that cannot be read as readings, with the first reason."""
    return deliveries.quarantine(deliveries.judge_lines(read_delivery_lines(spark, folder)))


def csv_scan_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The key and the 22 weather columns of every distinct valid reading."""
    return csv_delivery_ingest(spark, folder).select(KEY, *METEO_COLUMNS)


def readings_csv_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct labelled readings written as headed CSV below the shared folder and read
    back with the fixed schema; equals the distinct readings, NaN read back as NULL."""
    path = shared_path(spark, "csv", uuid4().hex, "well_readings")
    write_csv(distinct_well_readings(spark, folder), path)
    return read_csv(spark, path, READINGS_SCHEMA, na_tokens=())
