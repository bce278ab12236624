"""Training, evaluation and scoring jobs for the groundwater level category.

Training sets are cut from their lineage with ``checkpoint()`` into the shared folder
named by ``spark.checkpoint.dir``, so a lost executor costs a re-read, not a re-run of
sampling and feature building. Stored features and models live below the same folder,
named by a fingerprint of the input and parameters, each with a completion marker.
"""

from __future__ import annotations

import json
import logging
from itertools import product
from statistics import fmean
from uuid import uuid4

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phreatic.operators import encode, metrics, models, sampling
from phreatic.operators.features import FEATURE_MATRIX_COLUMNS, FeatureBlocks
from phreatic.operators.impute import WeatherGapFiller, WeatherGapFillerModel
from phreatic.plans.features import FEATURE_INPUT
from phreatic.presets import (
    GRID_FOLDS,
    GRID_MAX_DEPTHS,
    GRID_NUM_TREES,
    HOLDOUT_SHARE,
    SEED,
    TRAINING_SAMPLE_ROWS,
)
from phreatic.schema import KEY, TARGET
from phreatic.session import ensure_checkpoint_dir, fingerprint, shared_path, written
from phreatic.sources.deliveries import first_deliveries
from phreatic.sources.tables import (
    WELL_READINGS,
    distinct_scoring_readings,
    distinct_well_readings,
    read_delivery_lines,
    read_well_readings,
    table_path,
)

log = logging.getLogger(__name__)

LABEL = models.LABEL
IN_TRAINING = "split = 'train'"
SEASONALITY = ("month", "month_cosine")
PREDICTIONS_SCHEMA = "row_index bigint, piezo_groundwater_level_category string"


def _labelled(spark: SparkSession, folder: str) -> tuple[DataFrame, list[str]]:
    """Distinct labelled readings with their label code, and the code-to-label list."""
    df = distinct_well_readings(spark, folder, [*FEATURE_INPUT, TARGET]).filter(F.col(TARGET).isNotNull())
    # Copies add no label, so the labels need no shuffle of whole readings.
    labels = encode.vocabulary(read_well_readings(spark, folder), TARGET)
    return df.withColumn(LABEL, encode.code_of(F.col(TARGET), labels)), labels


def _split(spark: SparkSession, df: DataFrame, share: float = HOLDOUT_SHARE, seed: int = SEED) -> DataFrame:
    # The wide rows are computed once; finding the cutoff then reads their keys alone.
    ensure_checkpoint_dir(spark)
    return sampling.split_column(written(df, "readings"), share, seed)


def _holdout_output(model: PipelineModel, holdout: DataFrame, labels: list[str]) -> DataFrame:
    return _judged(model.transform(holdout), labels)


def _judged(scored: DataFrame, labels: list[str]) -> DataFrame:
    # Several reports and the caller read the predictions.
    return scored.select(
        KEY,
        F.col(TARGET).alias("true_category"),
        encode.label_of(F.col(models.PREDICTION), labels).alias("predicted_category"),
    ).checkpoint()


def _report(spark: SparkSession, name: str, key: str, predictions: DataFrame, model: PipelineModel | None) -> str:
    """Stores confusion matrix, per-class report, accuracy and importances of a hold-out."""
    path = shared_path(spark, "reports", name, key)
    confusion = metrics.confusion_counts(predictions, "true_category", "predicted_category")
    report = metrics.classification_report(confusion)
    confusion.write.mode("overwrite").parquet(f"{path}/confusion_matrix")
    report.write.mode("overwrite").parquet(f"{path}/classification_report")
    metrics.accuracy(predictions, "true_category", "predicted_category").write.mode("overwrite").parquet(f"{path}/accuracy")
    if model is not None:
        models.feature_importances(spark, model).write.mode("overwrite").parquet(f"{path}/feature_importances")
    log.info("%s: hold-out reports written to %s", name, path)
    return path


def _fit_holdout(spark: SparkSession, name: str, folder: str, classifier, exclude=()) -> DataFrame:
    df, labels = _labelled(spark, folder)
    return _judge_holdout(spark, name, folder, df, labels, classifier, exclude)


def _judge_holdout(spark: SparkSession, name: str, folder: str, df: DataFrame, labels: list[str], classifier, exclude) -> DataFrame:
    stages = models.classification_pipeline(classifier, exclude=exclude).getStages()
    model, scored = models.fit_stages(stages, _split(spark, df), IN_TRAINING)
    out = _judged(scored.filter(F.col("split") == "validation"), labels)
    _report(spark, name, _cache_key(spark, folder, {}), out, model)
    return out


def preprocess(spark: SparkSession, folder: str) -> DataFrame:
    """Design matrix of the labelled readings, state learned on the 'train' rows.

    One row per distinct labelled reading: its split, label code and design vector as an
    array, numbers first (median-filled), then one-hot text columns (mode-filled).
    """
    from pyspark.ml.functions import vector_to_array

    df, _labels = _labelled(spark, folder)
    split = _split(spark, df)
    stages = models.classification_pipeline(models.random_forest(1, 1, SEED)).getStages()[:-1]
    _, design = models.fit_stages(stages, split, IN_TRAINING)
    return design.select(KEY, "split", LABEL, vector_to_array(models.FEATURES).alias("design"))


def random_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Forest of 100 trees behind the standard preprocessing, judged on validation rows."""
    return _fit_holdout(spark, "random_forest", folder, models.random_forest(100, None, SEED))


def boosted_trees(spark: SparkSession, folder: str) -> DataFrame:
    """Boosted trees: 300 rounds, rate 0.1, depth 5, row and column sampling 0.8."""
    return _fit_holdout(spark, "boosted_trees", folder, models.boosted_trees(300, 0.1, 5, 0.8, 0.8, SEED))


def boosted_trees_shallow(spark: SparkSession, folder: str) -> DataFrame:
    """Shallow boosted trees: 200 rounds, rate 0.01, depth 3, row sampling 0.8."""
    return _fit_holdout(spark, "boosted_trees_shallow", folder, models.boosted_trees(200, 0.01, 3, 0.8, None, SEED))


def feature_importances(spark: SparkSession, folder: str) -> DataFrame:
    """Importance of each named design column of the validation-judged forest."""
    df, _labels = _labelled(spark, folder)
    stages = models.classification_pipeline(models.random_forest(100, None, SEED)).getStages()
    model, _ = models.fit_stages(stages, _split(spark, df), IN_TRAINING)
    return models.feature_importances(spark, model)


def _search_forest(
    spark: SparkSession, folded: DataFrame, seed: int, with_weather: bool = True
) -> tuple[PipelineModel, DataFrame]:
    """Best forest of the grid, refitted on all rows, and the mean accuracy of each candidate.

    With one seed, a smaller or shallower forest is a part of the largest one. So each fold grows
    one forest, and every candidate is judged as the part of it that it would have grown.
    """
    *preparation, _ = models.classification_pipeline(models.random_forest(), with_weather).getStages()

    def prepared(training: str) -> tuple[PipelineModel, DataFrame]:
        fitted, design = models.fit_stages(preparation, folded, training)
        return fitted, design.select(KEY, "fold", LABEL, models.FEATURES).checkpoint(eager=True)

    candidates = list(product(GRID_NUM_TREES, GRID_MAX_DEPTHS))
    parts = [(trees, models.UNLIMITED_DEPTH if depth is None else depth) for trees, depth in candidates]
    depths = [depth for _, depth in parts]
    largest = models.random_forest(max(GRID_NUM_TREES), max(depths), seed, ends=depths)
    scores: list[list[float]] = [[] for _ in candidates]
    for fold in range(GRID_FOLDS):
        vectors = prepared(f"fold != {fold}")[1]
        forest = largest.fit(vectors.filter(F.col("fold") != fold))
        judged = vectors.filter(F.col("fold") == fold)
        predicted = judged.select(LABEL, forest.predictions(judged, parts).alias("predicted"))
        right = [F.avg((F.col("predicted")[i] == F.col(LABEL)).cast("double")) for i in range(len(parts))]
        for own, score in zip(scores, predicted.agg(*right).first(), strict=True):
            if score is not None:
                own.append(score)
    means = [fmean(known) for known in scores]
    best = means.index(max(means))
    fitted, design = prepared("true")
    forest = models.random_forest(*candidates[best], seed).fit(design)
    rows = [(*candidate, mean, i == best) for i, (candidate, mean) in enumerate(zip(candidates, means, strict=True))]
    grid = spark.createDataFrame(rows, "num_trees int, max_depth int, mean_accuracy double, is_best boolean")
    return PipelineModel(stages=[*fitted.stages, forest]), grid


def grid_search(spark: SparkSession, folder: str) -> DataFrame:
    """Forest size and depth by three-fold stratified cross-validation, best one refitted."""
    df, labels = _labelled(spark, folder)
    train = _split(spark, df).filter(F.col("split") == "train")
    folded = sampling.stratified_folds(train, LABEL, GRID_FOLDS, SEED).checkpoint(eager=True)
    best, grid = _search_forest(spark, folded, SEED)
    path = shared_path(spark, "models", "grid_search", _cache_key(spark, folder, {}))
    models.StoredModel(best, labels).save(spark, path)
    return grid


def batch_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Forest fitted on every labelled reading, scoring every distinct scoring reading."""
    df, labels = _labelled(spark, folder)
    stages = models.classification_pipeline(models.random_forest(100, None, SEED)).getStages()
    model, _ = models.fit_stages(stages, written(df, "readings"), "true")
    scoring = distinct_scoring_readings(spark, folder, FEATURE_INPUT)
    return models.predict_labels(model, scoring, labels).withColumnRenamed("predicted_category", TARGET)


# ---------------------------------------------------------------- cached features, main job


def _cache_key(spark: SparkSession, folder: str, params: dict) -> str:
    """Names stored state by its parameters and by the files of the readings it comes from.

    Paths are those Spark resolves, and a file that is replaced has another size or time.
    """
    files = spark.read.format("binaryFile").load(table_path(folder, WELL_READINGS))
    identity = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    found = files.agg(F.count("*"), F.sum("length"), F.sum(identity)).first()
    return fingerprint(list(map(str, found)), params)


def build_feature_cache(spark: SparkSession, training: DataFrame, labels: list[str], path: str, params: dict) -> tuple[DataFrame, WeatherGapFillerModel]:
    """Stores label codes and feature-matrix columns of the training rows, once.

    The weather statistics are fitted on these rows and stored beside the table. A table
    is reused only when the completion marker names it with the same parameters; each
    build writes a new version and names it last, so an interrupted one is never read.
    """
    marker = f"{path}/_COMPLETE"
    made_with = json.loads(json.dumps({"params": params, "labels": labels}))
    known = json.loads(models.read_text(spark, marker) or "{}")
    if known.get("made_with") == made_with:
        table = spark.read.parquet(f"{path}/{known['version']}/features")
        return table, WeatherGapFillerModel.load(f"{path}/{known['version']}/weather")
    version = uuid4().hex
    weather = WeatherGapFiller().fit(training)
    features = FeatureBlocks().transform(weather.transform(training))
    features.select(KEY, F.col(LABEL).cast("int").alias(LABEL), *FEATURE_MATRIX_COLUMNS).write.parquet(
        f"{path}/{version}/features"
    )
    weather.write().save(f"{path}/{version}/weather")
    models.write_text(spark, marker, json.dumps({"version": version, "made_with": made_with}))
    return spark.read.parquet(f"{path}/{version}/features"), weather


def _training_rows(spark: SparkSession, folder: str, sample_rows: int, seed: int) -> tuple[DataFrame, list[str]]:
    df, labels = _labelled(spark, folder)
    keys = distinct_well_readings(spark, folder, [KEY, TARGET]).filter(F.col(TARGET).isNotNull())
    return sampling.sample_exact(df, sample_rows, seed, keys=keys), labels


def feature_cache_build(spark: SparkSession, folder: str, seed: int = SEED) -> DataFrame:
    """Training feature table with label codes over all distinct labelled readings."""
    df, labels = _labelled(spark, folder)
    params = {"job": "feature_cache_build", "seed": seed}
    path = shared_path(spark, "feature_cache", _cache_key(spark, folder, params))
    table, _ = build_feature_cache(spark, df, labels, path, params)
    return table


def _main_paths(spark: SparkSession, folder: str, params: dict) -> tuple[str, str]:
    key = _cache_key(spark, folder, params)
    return shared_path(spark, "feature_cache", key), shared_path(spark, "models", "train_and_score", key)


MAIN_PARAMS = {
    "job": "train_and_score",
    "sample_rows": TRAINING_SAMPLE_ROWS,
    "seed": SEED,
    "holdout": HOLDOUT_SHARE,
    "trees": list(GRID_NUM_TREES),
    "depths": [d for d in GRID_MAX_DEPTHS],
}


def train_main_model(spark: SparkSession, folder: str, params: dict = MAIN_PARAMS) -> models.StoredModel:
    """Sample, build or reuse features, search the forest grid, store model and mapping."""
    ensure_checkpoint_dir(spark)
    cache_path, model_path = _main_paths(spark, folder, params)
    if models.StoredModel.exists(spark, model_path):
        return models.StoredModel.load(spark, model_path)
    training, labels = _training_rows(spark, folder, params["sample_rows"], params["seed"])
    features, weather = build_feature_cache(spark, training, labels, cache_path, params)
    features = features.withColumn(TARGET, encode.label_of(F.col(LABEL), labels))
    split = sampling.split_column(features, params["holdout"], params["seed"]).checkpoint(eager=True)
    train = split.filter(F.col("split") == "train")
    holdout = split.filter(F.col("split") == "validation")
    folded = sampling.stratified_folds(train, LABEL, GRID_FOLDS, params["seed"]).checkpoint(eager=True)
    best, grid = _search_forest(spark, folded, params["seed"], with_weather=False)
    _report(spark, "train_and_score", _cache_key(spark, folder, params), _holdout_output(best, holdout, labels), best)
    grid.write.mode("overwrite").parquet(f"{model_path}_grid")
    full = PipelineModel(stages=[weather, FeatureBlocks(), *best.stages])
    stored = models.StoredModel(full, labels)
    stored.save(spark, model_path)
    return stored


def score_readings(spark: SparkSession, stored: models.StoredModel, scoring: DataFrame, output: str) -> DataFrame:
    """Predicts every reading, writes a headed CSV (row_index, category), reads it back."""
    predictions = models.predict_labels(stored.model, scoring, stored.labels).withColumnRenamed("predicted_category", TARGET)
    predictions.write.mode("overwrite").option("header", True).csv(output)
    return spark.read.schema(PREDICTIONS_SCHEMA).option("header", True).csv(output)


def train_and_score(spark: SparkSession, folder: str) -> DataFrame:
    """Main job: tuned forest on labelled readings, hold-out reports, scoring file predicted."""
    stored = train_main_model(spark, folder)
    _, model_path = _main_paths(spark, folder, MAIN_PARAMS)
    scoring = distinct_scoring_readings(spark, folder, FEATURE_INPUT)
    return score_readings(spark, stored, scoring, f"{model_path}_predictions")


def stored_main_model(spark: SparkSession, folder: str) -> models.StoredModel:
    """The model the main job stored for this input; fails clearly when there is none."""
    _, model_path = _main_paths(spark, folder, MAIN_PARAMS)
    return models.StoredModel.load(spark, model_path)


def score_with_stored_model(spark: SparkSession, folder: str) -> DataFrame:
    """Loads the stored model and mapping, predicts every scoring reading, writes the CSV.

    The main job is run first when it has not stored a model for this input yet.
    """
    _, model_path = _main_paths(spark, folder, MAIN_PARAMS)
    if not models.StoredModel.exists(spark, model_path):
        train_main_model(spark, folder)
    stored = stored_main_model(spark, folder)
    scoring = distinct_scoring_readings(spark, folder, FEATURE_INPUT)
    return score_readings(spark, stored, scoring, f"{model_path}_scored")


def judge_deliveries(spark: SparkSession, stored: models.StoredModel, lines: DataFrame) -> DataFrame:
    """Per delivery file, how many labelled readings a stored model gets right, and the score to beat.

    A reading delivered again counts for the file that brought it first. ``majority_share`` is what
    always guessing the file's most frequent category would reach.
    """
    ensure_checkpoint_dir(spark)
    readings = first_deliveries(lines).where(F.col(TARGET).isNotNull()).checkpoint()
    predicted = models.predict_labels(stored.model, readings, stored.labels)
    judged = readings.select(KEY, "file_name", TARGET).join(predicted, KEY)
    right = F.count_if(F.col("predicted_category") == F.col(TARGET))
    levels = judged.groupBy("file_name", TARGET).agg(F.count("*").alias("n"), right.alias("right"))
    files = levels.groupBy("file_name").agg(
        F.sum("n").alias("n_labelled"), F.sum("right").alias("n_correct"), F.max("n").alias("most")
    )
    shares = [(F.col(part) / F.col("n_labelled")).alias(name) for part, name in (("n_correct", "accuracy"), ("most", "majority_share"))]
    return files.select("file_name", "n_labelled", "n_correct", *shares)


def delivery_model_check(spark: SparkSession, folder: str) -> DataFrame:
    """The stored main model judged on each delivered file; trained first when none is stored."""
    train_main_model(spark, folder)
    return judge_deliveries(spark, stored_main_model(spark, folder), read_delivery_lines(spark, folder))


def model_store(spark: SparkSession, folder: str) -> DataFrame:
    """Saves the main model, loads it in a new session, and predicts with the loaded copy."""
    stored = train_main_model(spark, folder)
    path = shared_path(spark, "models", "model_store", _cache_key(spark, folder, {}))
    stored.save(spark, path)
    fresh = spark.newSession()
    loaded = models.StoredModel.load(fresh, path)
    scoring = distinct_scoring_readings(fresh, folder, FEATURE_INPUT)
    return models.predict_labels(loaded.model, scoring, loaded.labels).withColumnRenamed("predicted_category", TARGET)


# ---------------------------------------------------------------- experiments on a prefix


def _prefix_rows(spark: SparkSession, folder: str, rows: int) -> tuple[DataFrame, list[str]]:
    """The distinct readings with the ``rows`` smallest keys, then those with a target."""
    df = distinct_well_readings(spark, folder, [*FEATURE_INPUT, TARGET])
    cutoff = sampling.kth_smallest(distinct_well_readings(spark, folder, [KEY]), rows, hash_col=KEY, key=KEY)
    in_prefix = F.lit(True) if cutoff is None else F.col(KEY) <= F.lit(cutoff[1])
    labelled = df.filter(in_prefix & F.col(TARGET).isNotNull())
    labels = encode.vocabulary(read_well_readings(spark, folder).filter(in_prefix), TARGET)
    return labelled.withColumn(LABEL, encode.code_of(F.col(TARGET), labels)), labels


def _experiment(spark: SparkSession, name: str, folder: str, classifier, rows: int | None = TRAINING_SAMPLE_ROWS) -> DataFrame:
    if rows is None:
        df, labels = _labelled(spark, folder)
    else:
        df, labels = _prefix_rows(spark, folder, rows)
    return _judge_holdout(spark, name, folder, df, labels, classifier, SEASONALITY)


def forest_experiment(spark: SparkSession, folder: str) -> DataFrame:
    return _experiment(spark, "forest_experiment", folder, models.random_forest(100, None, SEED))


def boosted_trees_experiment(spark: SparkSession, folder: str) -> DataFrame:
    return _experiment(spark, "boosted_trees_experiment", folder, models.boosted_trees(300, 0.1, 5, 0.8, 0.8, SEED))


def shallow_boosting_experiment(spark: SparkSession, folder: str) -> DataFrame:
    return _experiment(spark, "shallow_boosting_experiment", folder, models.boosted_trees(200, 0.01, 3, 0.8, None, SEED))


def boosted_trees_whole_file(spark: SparkSession, folder: str) -> DataFrame:
    """Boosted trees on every labelled reading: 100 rounds, other settings at defaults."""
    gbt = models.boosted_trees(100, 0.1, 5, 1.0, None, SEED)
    return _experiment(spark, "boosted_trees_whole_file", folder, gbt, rows=None)
