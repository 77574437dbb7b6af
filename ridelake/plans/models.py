"""Model jobs: features, split, scaling, weights, training, reports and scoring.

Fitting a forest is the expensive step, so a fitted model is kept per session
and data folder and shared by the training report, the classification report,
the importances and the scoring jobs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.operators import features as feat
from ridelake.operators import models as ml
from ridelake.session import ensure_checkpoint_dir, new_work_dir
from ridelake.sources.tables import read_stored_trips, table_path

TIP_SCORE_COLUMNS = (
    "fare_amount",
    "trip_distance",
    "trip_duration_minutes",
    "pickup_hour",
    "day_of_week",
    "is_weekend",
    "is_night",
    "borough_indicators",
    "will_tip",
    "prediction",
)


def _stored(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_stored_trips(spark, table_path(data_dir, "stored_trips"))


def _training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.tip_training_rows(_stored(spark, data_dir))


def tip_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored trips fit for the tip model, with hour, weekday, label and borough."""
    return _training_rows(spark, data_dir)


def tip_rate_by_pickup_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of tipped trips per pickup borough among the training rows."""
    return feat.tip_rate_by_borough(_training_rows(spark, data_dir))


def encode_pickup_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pickup borough gets which indicator column."""
    return feat.borough_encoding(_training_rows(spark, data_dir))


def tip_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tip model's feature rows with the borough indicator map."""
    rows = _training_rows(spark, data_dir)
    return feat.tip_features(rows, feat.borough_vocabulary(rows))


def fare_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fare model's feature rows, one per stored trip."""
    return feat.fare_features(_stored(spark, data_dir))


def trip_calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar features of every distinct pickup time."""
    return feat.calendar_features(_stored(spark, data_dir))


def split_trips_train_test(spark: SparkSession, data_dir: str, seed: int = feat.SPLIT_SEED) -> DataFrame:
    """The tip training rows with ``is_test``: a seeded 80/20 split."""
    return feat.split_train_test(_training_rows(spark, data_dir), seed)


def tip_feature_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and population standard deviation of every tip feature over all rows."""
    rows = _training_rows(spark, data_dir)
    boroughs = feat.borough_vocabulary(rows)
    expanded = feat.expand_indicators(feat.tip_features(rows, boroughs), boroughs)
    return feat.feature_scaling(expanded, ml.tip_feature_names(boroughs))


def tip_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced class weights of the tip label over all training rows."""
    return feat.class_weights(_training_rows(spark, data_dir))


# ---------------------------------------------------------------------------
# Tip classifier


@dataclass
class TipRun:
    model: ml.TipModel
    split: DataFrame
    scored_test: DataFrame
    saved_at: str


_TIP_RUNS: dict[tuple, TipRun] = {}
_FARE_RUNS: dict[tuple, tuple] = {}


def _run_key(spark: SparkSession, data_dir: str) -> tuple:
    """Names the application and the exact files of the trips table, so changed data is fitted anew."""
    files = _stored_files(spark, data_dir).agg(F.count(F.lit(1)), F.sum(F.xxhash64("file").cast("decimal(20,0)")))
    return (spark.sparkContext.applicationId, data_dir.rstrip("/"), *files.first())


def _stored_files(spark: SparkSession, data_dir: str) -> DataFrame:
    version = ("file_path", "file_size", "file_modification_time")
    rows = spark.read.parquet(table_path(data_dir, "stored_trips"))
    return rows.select(F.struct(*[F.col(f"_metadata.{c}") for c in version]).alias("file")).distinct()


def fit_tip_run(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> TipRun:
    """Split, fit on the training part, score the test part and save the
    pipeline (replacing an earlier save)."""
    key = _run_key(spark, data_dir)
    if key in _TIP_RUNS and model_dir is None:
        return _TIP_RUNS[key]
    ensure_checkpoint_dir(spark)
    rows = _training_rows(spark, data_dir)
    boroughs = feat.borough_vocabulary(rows)
    split = feat.split_train_test(rows).cache()
    train = split.where(~F.col("is_test")).drop("is_test")
    test = split.where(F.col("is_test")).drop("is_test")
    model = ml.fit_tip_classifier(train, boroughs)
    target = model_dir or new_work_dir(spark, "tip_model")
    model.pipeline.write().overwrite().save(target)
    scored = ml.score_tip(model.pipeline, test).withColumn(
        "borough_indicators", feat.borough_indicator_map(boroughs)
    )
    run = TipRun(model, split, scored.cache(), target)
    _TIP_RUNS[key] = run
    return run


def train_tip_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and evaluate the tip classifier; print the report and accuracy."""
    run = fit_tip_run(spark, data_dir)
    report = ml.classification_report(run.scored_test)
    report.show(truncate=False)
    summary = ml.classification_summary(run.scored_test)
    train_rows = run.split.where(~F.col("is_test")).agg(F.count(F.lit(1)).alias("train_rows"))
    first = summary.first()
    print(f"Accuracy: {100 * (first['accuracy'] or 0.0):.2f}%")
    n_train = train_rows.first()["train_rows"]
    return summary.select(
        F.lit(n_train).cast("long").alias("train_rows"),
        F.col("test_rows").cast("long"),
        "accuracy",
        "balanced_accuracy",
    )


def tip_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out precision, recall, F1 and support per class, with averages."""
    return ml.classification_report(fit_tip_run(spark, data_dir).scored_test)


def tip_feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impurity-based importance of every named tip feature."""
    run = fit_tip_run(spark, data_dir)
    return spark.createDataFrame(ml.feature_importances(run.model), "feature string, importance double")


def score_trips_tip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The held-out tip rows with the classifier's prediction."""
    return fit_tip_run(spark, data_dir).scored_test.select(*TIP_SCORE_COLUMNS)


def load_tip_model(path: str) -> PipelineModel:
    """A saved tip pipeline; it scores tip training rows by itself."""
    return PipelineModel.load(path)


# ---------------------------------------------------------------------------
# Fare regressor


def fit_fare_run(spark: SparkSession, data_dir: str):
    """Split the fare rows, fit on the training part, score the test part."""
    key = _run_key(spark, data_dir)
    if key in _FARE_RUNS:
        return _FARE_RUNS[key]
    ensure_checkpoint_dir(spark)
    # A fare that is not a number can neither be learned nor compared.
    rows = feat.fare_features(_stored(spark, data_dir)).where(~F.isnan("fare_amount"))
    split = feat.split_train_test(rows).cache()
    train = split.where(~F.col("is_test")).drop("is_test")
    test = split.where(F.col("is_test")).drop("is_test")
    model = ml.fit_fare_regressor(train)
    scored = ml.score_fare(model.pipeline, test).select(*feat.FARE_FEATURES, "fare_amount", "prediction").cache()
    _FARE_RUNS[key] = (model, split, scored)
    return _FARE_RUNS[key]


def train_fare_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and evaluate the fare model: MSE and R² on the held-out rows."""
    model, split, scored = fit_fare_run(spark, data_dir)
    summary = ml.regression_summary(scored)
    first = summary.first()
    print(f"Mean squared error: {first['mse']:.2f}")
    print(f"R2 score: {100 * (first['r2'] or 0.0):.2f}%")
    n_train = split.where(~F.col("is_test")).count()
    return summary.select(
        F.lit(n_train).cast("long").alias("train_rows"),
        F.col("test_rows").cast("long"),
        "mse",
        "r2",
        "r2_percent",
    )


def score_trips_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """The held-out fare rows with the regressor's prediction."""
    return fit_fare_run(spark, data_dir)[2]


def fare_residuals_by_pickup_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fare model's held-out error per pickup zone, to find zones it misprices."""
    return ml.fare_residuals(score_trips_fare(spark, data_dir))
