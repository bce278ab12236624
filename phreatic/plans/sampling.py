"""Sampling, ordering, splitting, fold assignment, encoding and metric jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phreatic.functions.dates import parse_date
from phreatic.operators import encode, metrics, sampling
from phreatic.presets import GRID_FOLDS, HOLDOUT_SHARE, SEED, TRAINING_SAMPLE_ROWS
from phreatic.schema import KEY, MEASUREMENT_DATE, TARGET
from phreatic.sources.tables import distinct_scoring_readings, distinct_well_readings


def _labelled(spark: SparkSession, folder: str, columns: list[str]) -> DataFrame:
    return distinct_well_readings(spark, folder, columns).filter(F.col(TARGET).isNotNull())


def sample_exact(spark: SparkSession, folder: str, n: int = TRAINING_SAMPLE_ROWS, seed: int = SEED) -> DataFrame:
    keys = distinct_well_readings(spark, folder, [KEY])
    return sampling.sample_exact(keys, n, seed)


def shuffle_positions(spark: SparkSession, folder: str, seed: int = SEED) -> DataFrame:
    return sampling.shuffle_positions(distinct_well_readings(spark, folder, [KEY]), seed)


def train_validation_split(spark: SparkSession, folder: str, share: float = HOLDOUT_SHARE, seed: int = SEED) -> DataFrame:
    return sampling.split_column(_labelled(spark, folder, [KEY, TARGET]), share, seed).select(KEY, "split")


def stratified_folds(spark: SparkSession, folder: str, folds: int = GRID_FOLDS, seed: int = SEED) -> DataFrame:
    return sampling.stratified_folds(_labelled(spark, folder, [KEY, TARGET]), TARGET, folds, seed).select(KEY, "fold")


def encode_labels(spark: SparkSession, folder: str) -> DataFrame:
    df = distinct_well_readings(spark, folder, [KEY, TARGET])
    labels = encode.vocabulary(df, TARGET)
    return df.select(KEY, encode.code_of(F.col(TARGET), labels).alias("label_code"))


def decode_labels(spark: SparkSession, folder: str) -> DataFrame:
    labels = encode.vocabulary(distinct_well_readings(spark, folder, [KEY, TARGET]), TARGET)
    return encode.label_mapping(spark, labels)


def factorize(spark: SparkSession, folder: str) -> DataFrame:
    df = distinct_well_readings(spark, folder, [KEY, "piezo_producer_name"])
    return encode.factorize(df, "piezo_producer_name", name="producer_code")


def one_hot(spark: SparkSession, folder: str) -> DataFrame:
    column = "piezo_obtention_mode"
    labels = encode.vocabulary(distinct_well_readings(spark, folder, [KEY, column]), column)
    return encode.one_hot_long(distinct_scoring_readings(spark, folder, [KEY, column]), column, labels)


def _stand_in(spark: SparkSession, folder: str) -> DataFrame:
    df = _labelled(spark, folder, [KEY, TARGET, MEASUREMENT_DATE])
    month = F.month(parse_date(F.col(MEASUREMENT_DATE)))
    return df.select(F.col(TARGET).alias("true"), metrics.stand_in_prediction(month).alias("pred"))


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.confusion_counts(_stand_in(spark, folder), "true", "pred")


def classification_report(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.classification_report(confusion_matrix(spark, folder))


def accuracy(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.accuracy(_stand_in(spark, folder), "true", "pred")


def weighted_f1(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.weighted_f1(classification_report(spark, folder))
