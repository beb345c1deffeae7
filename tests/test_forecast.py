"""The forecaster: laws of the forest output, saving and loading, fallbacks."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from hangarflow.operators import forecast
from hangarflow.plans import forecasting
from hangarflow.sources.tables import Tables
from tests.conftest import data_root


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="module")
def saved(spark, folder):
    path = tempfile.mkdtemp(prefix="model-")
    return forecasting.fit_or_load(spark, folder, path)


def test_tree_mean_equals_forest_prediction(spark, saved):
    features = spark.read.parquet(f"{saved.path}/training_rows")
    spread = forecast.tree_spread(saved.model, features)
    forest = saved.model.transform(features.withColumn("label", F.col("label").cast("double")))
    joined = spread.join(forest.select("wpno_i", "prediction"), "wpno_i").collect()
    assert joined and all(abs(r._p - r.prediction) < 1e-6 for r in joined)
    assert all(r._s >= 0 for r in joined)


def test_interval_laws(spark, saved, folder):
    t = Tables(spark, folder)
    out = forecast.predict_with_interval(saved.model, forecast.request_features(t.requests, saved.dictionaries))
    rows = out.collect()
    assert len(rows) == t.requests.count()
    for r in rows:
        assert 0 <= r.lower <= r.prediction <= r.upper
        assert 0 <= r.confidence <= 100 and r.std >= 0


def test_importances_sum_to_one(saved):
    rows = forecast.feature_importance(saved.model).collect()
    assert len(rows) == 9
    assert abs(sum(r.importance for r in rows) - 1.0) < 1e-9
    assert [r.rank for r in rows] == list(range(1, 10))


def test_saved_model_is_loaded_not_refit(spark, saved, folder):
    path = saved.path.rsplit("/versions/", 1)[0]
    again = forecasting.fit_or_load(spark, folder, path)
    assert again.path == saved.path
    refit = forecasting.fit_or_load(spark, folder, path, refit=True)
    assert refit.path != saved.path
    assert forecasting.fit_or_load(spark, folder, path).path == refit.path


def test_forest_learns_a_known_relation_on_held_out_rows(spark):
    import random

    rnd = random.Random(11)
    rows = []
    for i in range(400):
        planned = rnd.randint(0, 300)
        hours = rnd.uniform(1000, 60000)
        # made up: parts grow with the plan and with age, plus noise
        label = int(0.8 * planned + hours / 1000 + rnd.gauss(0, 5))
        rows.append((i, max(label, 0), rnd.randint(0, 4), hours, hours / 2, 2.0, rnd.randint(0, 1),
                     rnd.randint(0, 9), rnd.uniform(5, 40), planned, planned * 90.0))
    schema = ("wpno_i bigint, label bigint, ac_typ_code int, aircraft_hours double, "
              "aircraft_cycles double, hours_per_cycle double, is_eol int, station_code int, "
              "duration_days double, planned_parts_count bigint, planned_cost double")
    data = forecast.fold_assignment(spark.createDataFrame(rows, schema), 4)
    model = forecast.fit_forest(data.filter(F.col("fold") != 0))
    test = data.filter(F.col("fold") == 0).withColumn("label", F.col("label").cast("double"))
    mean = data.filter(F.col("fold") != 0).agg(F.avg("label")).first()[0]
    scored = model.transform(test).select(
        ((F.col("prediction") - F.col("label")) ** 2).alias("se"),
        ((F.lit(mean) - F.col("label")) ** 2).alias("base")).agg(F.sum("se"), F.sum("base")).first()
    assert 1 - scored[0] / scored[1] > 0.8


def test_too_few_rows_is_an_error(spark, saved):
    features = spark.read.parquet(f"{saved.path}/training_rows").limit(5)
    with pytest.raises(forecast.TooFewTrainingRows):
        forecast.fit_forest(features)


def test_fallback_methods(spark):
    intervals = spark.createDataFrame([(1, 10.0, 0.5), (2, 10.0, 9.0), (3, 10.0, 9.0)],
                                      "request_id bigint, _p double, _s double")
    feats = spark.createDataFrame([(1, 5), (2, 20), (3, 0)], "request_id bigint, planned_parts_count bigint")
    stats = spark.createDataFrame([(12.4, 3.0, 0.5)], "label_mean double, label_std double, accuracy_factor double")
    got = {r.request_id: r for r in forecast.choose_forecast(intervals, feats, stats).collect()}
    assert got[1].method == "ML Model" and got[1].predicted_parts == 10
    assert got[2].method == "Adjusted Planned Material"
    assert (got[2].predicted_parts, got[2].lower, got[2].upper, got[2].confidence) == (10, 8, 12, 60.0)
    assert got[3].method == "Historical Average"
    assert (got[3].predicted_parts, got[3].lower, got[3].upper, got[3].confidence) == (12, 9, 15, 40.0)


def test_score_forecast_requests(spark, saved, folder):
    path = saved.path.rsplit("/versions/", 1)[0]
    rows = forecasting.score_forecast_requests(spark, folder, path).collect()
    assert len(rows) == Tables(spark, folder).requests.count()
    for r in rows:
        assert 0 <= r.confidence <= 100
        if r.method == "ML Model":
            assert r.lower <= r.predicted_parts <= r.upper


def test_cross_validate_folds(spark, saved):
    features = spark.read.parquet(f"{saved.path}/training_rows")
    row = forecast.cross_validate(features).first()
    assert row.folds == 5 and row.r2_std >= 0
    sizes = [r["count"] for r in forecast.fold_assignment(features, 5).groupBy("fold").count().collect()]
    assert max(sizes) - min(sizes) <= 1


def test_forecasts_are_explained_in_words(spark):
    rows = spark.createDataFrame([("ML Model", None, 71.0), ("Adjusted Planned Material", 40, 60.0), ("Historical Average", 0, 40.0)],
                                 "method string, planned long, confidence double")
    words = forecast.explanation(F.col("method"), F.col("planned"), F.lit(118), F.lit(1.3))
    got = rows.select(words, forecast.interpretation(F.col("confidence"))).collect()
    assert [r[0] for r in got] == ["Prediction based on Random Forest model trained on 118 C-checks",
                                   "Based on planned material (40 parts) adjusted by historical accuracy factor (1.30)",
                                   "Based on average material usage from 118 historical C-checks"]
    assert [r[1].split()[0] for r in got] == ["High", "Medium", "Low"]


def test_next_visit_request_takes_defaults_for_what_the_latest_check_lacks(spark):
    state = spark.createDataFrame([("AAA", 7, None, None, 0, 100.0, 50.0)],
                                  "ac_registr string, wpno_i long, ac_typ string, station string, is_eol int, "
                                  "aircraft_hours double, aircraft_cycles double")
    row = forecast.next_visit_requests(state).first()
    assert (row.request_id, row.latest_wpno_i, row.ac_typ, row.station, row.is_eol) == ("AAA", 7, "A320S", "TLLM", 0)


def test_backtest_learns_from_earlier_years_only(spark, folder):
    rows = forecasting.backtest_forecasts(spark, folder).toPandas().set_index("year")
    visits = forecast.training_rows(Tables(spark, folder).master).select(
        F.year("start_date").alias("year"), F.col("consumed_parts_count").cast("double").alias("parts"),
        F.coalesce("planned_parts_count", F.lit(0)).cast("double").alias("planned")).dropna().toPandas()
    years = [y for y in sorted(visits.year.unique()) if (visits.year < y).sum() >= 10]
    assert sorted(rows.index) == years != []
    for year, row in rows.iterrows():
        before, test = visits[visits.year < year], visits[visits.year == year]
        known, planned = before[before.planned > 0], test[test.planned > 0]
        factor = (known.parts / known.planned).median() if len(known) else 1.0
        assert (row.training_visits, row.test_visits, row.planned_visits) == (len(before), len(test), len(planned))
        assert row.average_error == pytest.approx((test.parts - round(before.parts.mean())).abs().mean())
        if len(planned):
            assert row.plan_error == pytest.approx((planned.parts - (planned.planned * factor).round()).abs().mean())
        assert row.model_error >= 0


def test_training_rows_are_spread_over_tasks_in_a_fixed_order(spark, saved, monkeypatch):
    features = spark.read.parquet(f"{saved.path}/training_rows").coalesce(1)
    n = features.count()
    monkeypatch.setattr(forecast, "ROWS_PER_TASK", -(-n // 4))
    parts = forecast.spread_rows(features).rdd.map(lambda r: r.wpno_i).glom().collect()
    assert len(parts) == 4 and all(0 < len(p) < n for p in parts) and all(p == sorted(p) for p in parts)
    assert sorted(sum(parts, [])) == sorted(r.wpno_i for r in features.collect())


def test_alike_training_rows_share_a_task(spark, monkeypatch):
    group = F.col("wpno_i") % 4
    features = (spark.range(400).withColumnRenamed("id", "wpno_i").withColumn("label", (group * 100).cast("double"))
                .withColumns({c: F.lit(1.0) for c in forecast.FEATURES}).withColumn("planned_parts_count", group))
    monkeypatch.setattr(forecast, "ROWS_PER_TASK", 100)
    labels = forecast.spread_rows(features).rdd.map(lambda r: r.label).glom().collect()
    assert sorted(map(set, labels), key=min) == [{0.0}, {100.0}, {200.0}, {300.0}] and sum(map(len, labels)) == 400


def test_written_master_view_is_not_built_again(spark, folder, tmp_path):
    t, path = Tables(spark, folder), str(tmp_path / "master")
    written = t.write_master(path)
    assert written.count() == t.workpacks.count()
    assert all(f.startswith(f"file://{path}/") for view in (t.master, t.master_saved) for f in view.inputFiles())
