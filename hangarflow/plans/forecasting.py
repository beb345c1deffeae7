"""Train, save, load and apply the visit material forecaster.

A model folder holds one sub-folder per fitted version under ``versions/``:
the written master view and training rows it was fitted on, the code
dictionaries, the median fill values, the fitted pipeline, and a one-row
statistics table written last.  A version without statistics is incomplete
and ignored; the newest complete version is loaded.  Refitting adds a
version and never deletes an earlier one.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from hangarflow.operators import calibration, forecast, recommend
from hangarflow.operators.aircraft import latest_aircraft_state
from hangarflow.operators.ranking import scalar_row
from hangarflow.session import dataset_tag, new_output_dir, shared_dir
from hangarflow.sources.tables import Tables


#: Columns of a backtest: mean errors in parts, one row per tested year.
BACKTEST = ("year int, training_visits bigint, test_visits bigint, average_error double, "
            "planned_visits bigint, plan_error double, model_error double")

#: Visits of earlier years from which a year's ranges can be set.
MIN_CALIBRATION_ROWS = 40
CALIBRATED = ("wpno_i bigint, year int, actual bigint, predicted double, lower double, upper double, "
              "inside boolean, plain_inside boolean")


@dataclass
class Forecaster:
    """A fitted forecaster and the tables saved with it."""

    model: PipelineModel
    dictionaries: DataFrame
    fills: DataFrame
    stats: DataFrame
    path: str


def default_model_path(spark: SparkSession, tables_dir: str) -> str:
    """Model folder for an input dataset, under the session's shared folder."""
    return f"{shared_dir(spark)}/hangarflow/models/material_forecaster-{dataset_tag(tables_dir)}"


def latest_version(spark: SparkSession, model_path: str) -> str | None:
    """The newest complete version under ``model_path``, or None."""
    try:
        stats = spark.read.parquet(f"{model_path}/versions/*/stats")
    except AnalysisException:
        return None
    return stats.agg(F.max("version")).first()[0]


def load_forecaster(spark: SparkSession, model_path: str, version: str) -> Forecaster:
    vdir = f"{model_path}/versions/{version}"
    return Forecaster(model=PipelineModel.load(f"{vdir}/model"),
                      dictionaries=spark.read.parquet(f"{vdir}/dictionaries"),
                      fills=spark.read.parquet(f"{vdir}/fill_values"),
                      stats=spark.read.parquet(f"{vdir}/stats"),
                      path=vdir)


def fit_forecaster(spark: SparkSession, tables: Tables, model_path: str) -> Forecaster:
    """Fit on every visit with consumption, cross-validate and save a version."""
    version = time.strftime("%Y%m%dT%H%M%S", time.gmtime()) + "-" + uuid.uuid4().hex[:8]
    vdir = f"{model_path}/versions/{version}"

    master = tables.write_master(f"{vdir}/master")
    n = forecast.training_rows(master).count()
    if n < forecast.MIN_TRAINING_ROWS:
        raise forecast.TooFewTrainingRows(
            f"{n} visits with consumption; at least {forecast.MIN_TRAINING_ROWS} are needed to train")

    forecast.encode_labels(master).write.parquet(f"{vdir}/dictionaries")
    dictionaries = spark.read.parquet(f"{vdir}/dictionaries")
    forecast.fill_values(master).write.parquet(f"{vdir}/fill_values")
    fills = spark.read.parquet(f"{vdir}/fill_values")
    forecast.training_features(master, dictionaries, fills).write.parquet(f"{vdir}/training_rows")
    features = spark.read.parquet(f"{vdir}/training_rows")

    with ThreadPool(1) as pool:  # the saved forest is trained beside those that judge it
        judged = pool.apply_async(inheritable_thread_target(spark)(forecast.cross_validate), (features,))
        forecast.fit_forest(features).write().save(f"{vdir}/model")
        cv = judged.get()
    label = forecast.training_stats(features)
    factor = forecast.accuracy_factor(master)
    f, c = scalar_row(factor), scalar_row(cv)
    stats = label.select(F.col("n").alias("training_rows"), "label_mean", "label_std", "label_min",
                         "label_max", f["factor"].alias("accuracy_factor"),
                         c["r2_mean"].alias("cv_r2_mean"), c["r2_std"].alias("cv_r2_std"),
                         F.lit(model_path).alias("model_path"), F.lit(version).alias("version"))
    stats.write.parquet(f"{vdir}/stats")
    return load_forecaster(spark, model_path, version)


def fit_or_load(spark: SparkSession, tables_dir: str, model_path: str | None = None,
                refit: bool = False, tables: Tables | None = None) -> Forecaster:
    """Load the newest saved version unless ``refit``; fit one if none exists.

    ``tables`` are those of ``tables_dir`` where the caller reads them too: the master view
    is then built once for both.
    """
    path = model_path or default_model_path(spark, tables_dir)
    if not refit:
        version = latest_version(spark, path)
        if version is not None:
            return load_forecaster(spark, path, version)
    return fit_forecaster(spark, tables or Tables(spark, tables_dir), path)


def train_material_model(spark: SparkSession, tables_dir: str, model_path: str | None = None,
                         refit: bool = False) -> DataFrame:
    """Fit (or load) the forecaster and return its statistics row."""
    f = fit_or_load(spark, tables_dir, model_path, refit)
    return f.stats.select("training_rows", "label_mean", "label_std", "label_min", "label_max",
                          "accuracy_factor", "cv_r2_mean", "cv_r2_std", "model_path")


# ---------------------------------------------------------------- features

def encode_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Code dictionaries of aircraft type and station."""
    return forecast.encode_labels(Tables(spark, tables_dir).master)


def training_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The forecaster's training matrix."""
    return forecast.training_features(Tables(spark, tables_dir).master_saved)


def standardize_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training features scaled to zero mean and unit variance."""
    return forecast.standardize_features(training_features(spark, tables_dir))


def training_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics of the training label."""
    rows = forecast.training_rows(Tables(spark, tables_dir).master)
    return forecast.training_stats(rows.select(F.col("consumed_parts_count").cast("bigint").alias("label")))


def accuracy_factor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median consumed/planned parts ratio."""
    return forecast.accuracy_factor(Tables(spark, tables_dir).master_saved)


def request_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature rows of the forecast requests."""
    t = Tables(spark, tables_dir)
    return forecast.request_features(t.requests, forecast.encode_labels(t.master))


def cross_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cross-validated R² of the forecaster."""
    return forecast.cross_validate(training_features(spark, tables_dir))


def backtest_forecasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Errors of the forecaster on each year's visits after learning only from earlier years."""
    folder = new_output_dir(spark, "backtest")
    (forecast.training_rows(Tables(spark, tables_dir).master).filter(F.col("start_date").isNotNull())
     .withColumn("year", F.year("start_date")).write.parquet(f"{folder}/visits"))
    visits, known = spark.read.parquet(f"{folder}/visits"), 0
    spark.createDataFrame([], BACKTEST).write.parquet(f"{folder}/errors")
    for year, n in sorted(map(tuple, visits.groupBy("year").count().collect())):
        if known >= forecast.MIN_TRAINING_ROWS:
            errors = forecast.backtest(visits.filter(F.col("year") < year), visits.filter(F.col("year") == year))
            (errors.select(F.lit(year).alias("year"), F.lit(known).cast("bigint").alias("training_visits"), "*")
             .write.mode("append").parquet(f"{folder}/errors"))
        known += n
    return spark.read.schema(BACKTEST).parquet(f"{folder}/errors")


def calibrate_forecast_ranges(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ranges of each year's forecasts, set from earlier years only, and whether they held.

    Also writes a range for every forecast request, learned from all visits.
    """
    folder, t = out_dir or new_output_dir(spark, "calibrated_ranges"), Tables(spark, tables_dir)
    forecast.training_rows(t.master).withColumn("year", F.year("start_date")).write.parquet(f"{folder}/visits")
    visits, read = spark.read.parquet(f"{folder}/visits"), spark.read.schema(f"{CALIBRATED}, error double").parquet
    spark.createDataFrame([], f"{CALIBRATED}, error double").write.parquet(f"{folder}/years")
    counts = sorted(map(tuple, visits.filter("year is not null").groupBy("year").count().collect()))
    tested = [year for i, (year, _) in enumerate(counts) if sum(n for _, n in counts[:i]) >= MIN_CALIBRATION_ROWS]
    if visits.count() < MIN_CALIBRATION_ROWS:
        return read(f"{folder}/years").drop("error")
    calibration.first_errors(visits.filter(F.col("year") < tested[0]) if tested else visits).write.parquet(f"{folder}/first_errors")

    def margins() -> list[float]:
        return calibration.margins(spark.read.parquet(f"{folder}/first_errors").unionByName(read(f"{folder}/years").select("error")))

    for year in tested:
        model, prepared = calibration.fit(visits.filter(F.col("year") < year))
        features = forecast.training_features(visits.filter(F.col("year") == year), *prepared)
        actual = F.col("label")
        (calibration.ranges(model, features, margins())
         .select("wpno_i", F.lit(year).alias("year"), actual.cast("bigint").alias("actual"), "predicted", "lower", "upper",
                 actual.between(F.col("lower"), F.col("upper")).alias("inside"),
                 actual.between(F.col("plain_lower"), F.col("plain_upper")).alias("plain_inside"), "error")
         .write.mode("append").parquet(f"{folder}/years"))
    model, (dictionaries, _) = calibration.fit(visits)
    (calibration.ranges(model, forecast.request_features(t.requests, dictionaries), margins())
     .select("request_id", "predicted", "lower", "upper").write.parquet(f"{folder}/requests"))
    return read(f"{folder}/years").drop("error")


def similar_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most similar past C-checks of each request."""
    t = Tables(spark, tables_dir)
    return forecast.similar_checks(t.master, t.workpacks, t.requests)


# ---------------------------------------------------------------- scoring

def predict_with_interval(spark: SparkSession, tables_dir: str,
                          model_path: str | None = None) -> DataFrame:
    """Forest prediction, interval and confidence per request."""
    t = Tables(spark, tables_dir)
    f = fit_or_load(spark, tables_dir, model_path, tables=t)
    return forecast.predict_with_interval(f.model, forecast.request_features(t.requests, f.dictionaries))


def feature_importance(spark: SparkSession, tables_dir: str,
                       model_path: str | None = None) -> DataFrame:
    """Importance of each forecaster feature."""
    return forecast.feature_importance(fit_or_load(spark, tables_dir, model_path).model)


def _chosen(f: Forecaster, requests: DataFrame) -> DataFrame:
    features = forecast.request_features(requests, f.dictionaries)
    spread = forecast.tree_spread(f.model, features).select("request_id", "_p", "_s")
    return forecast.choose_forecast(
        spread, features, f.stats.select("label_mean", "label_std", "accuracy_factor"))


def _forecasts(spark: SparkSession, tables_dir: str, model_path: str | None):
    t = Tables(spark, tables_dir)
    f = fit_or_load(spark, tables_dir, model_path, tables=t)
    return t, f, _chosen(f, t.requests)


def forecast_budget(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Budget, buffer and confidence level per request."""
    t, _, chosen = _forecasts(spark, tables_dir, model_path)
    return forecast.forecast_budget(chosen, t.master)


def forecast_vs_similar(spark: SparkSession, tables_dir: str,
                        model_path: str | None = None) -> DataFrame:
    """Forecast against similar past checks per request."""
    t, _, chosen = _forecasts(spark, tables_dir, model_path)
    return forecast.forecast_vs_similar(chosen, forecast.similar_checks(t.master, t.workpacks, t.requests))


def explain_forecasts(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """What each request's forecast rests on and how far to trust it, in words."""
    t, f, chosen = _forecasts(spark, tables_dir, model_path)
    stats = scalar_row(f.stats.select("training_rows", "accuracy_factor"))
    words = forecast.explanation(F.col("method"), F.col("planned_parts_count"), stats["training_rows"], stats["accuracy_factor"])
    return (chosen.join(t.requests.select("request_id", "planned_parts_count"), "request_id")
            .select("request_id", "method", "confidence", words.alias("explanation"),
                    forecast.interpretation(F.col("confidence")).alias("interpretation")))


def forecast_next_visits(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Forecast of every aircraft's next C-check from its state at the latest one."""
    t = Tables(spark, tables_dir)
    f = fit_or_load(spark, tables_dir, model_path, tables=t)
    master = t.master_saved
    requests = forecast.next_visit_requests(latest_aircraft_state(master))
    chosen = _chosen(f, requests)
    budget = forecast.forecast_budget(chosen, master).select("request_id", "budget")
    stats = scalar_row(f.stats.select("training_rows", "accuracy_factor"))
    words = forecast.explanation(F.col("method"), F.col("planned_parts_count"), stats["training_rows"], stats["accuracy_factor"])
    return (requests.join(chosen, "request_id").join(budget, "request_id")
            .select(F.col("request_id").alias("ac_registr"), "latest_wpno_i", "ac_typ", "station", "aircraft_hours", "aircraft_cycles",
                    "method", "predicted_parts", "lower", "upper", "confidence", "budget", words.alias("explanation")))


def recommend_material(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parts to preload for each request, from its similar past checks."""
    t = Tables(spark, tables_dir)
    folder = new_output_dir(spark, "similar_checks")
    forecast.similar_checks(t.master, t.workpacks, t.requests).write.parquet(folder)
    return recommend.recommend_material(spark.read.parquet(folder), t.workpacks, t.kept, t.planned)


def score_forecast_requests(spark: SparkSession, tables_dir: str, model_path: str | None = None,
                            out_dir: str | None = None) -> DataFrame:
    """Forecast every request, write one row per request and return them."""
    t, _, chosen = _forecasts(spark, tables_dir, model_path)
    budget = forecast.forecast_budget(chosen, t.master_saved)
    similar = forecast.forecast_vs_similar(
        chosen, forecast.similar_checks(t.master_saved, t.workpacks, t.requests))
    rows = (chosen.join(budget, "request_id").join(similar, "request_id")
            .select("request_id", "method", "predicted_parts", "lower", "upper", "confidence",
                    "budget", "confidence_level", "similar_mean",
                    F.col("gap_pct").alias("similar_gap_pct")))
    out = out_dir or new_output_dir(spark, "forecasts")
    rows.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)
