"""Forecast the parts count of a visit: features, forest, intervals, fallbacks.

The forecaster is a regression forest over nine visit features.  Training rows
are every visit with attributed consumption.  Categorical features are coded
by sorted dictionaries learned from the training rows; missing numeric
features take the exact training median.  Requests are scored by every tree
so the spread of the trees gives an interval and a confidence; when the
forest is unsure, the plan adjusted by the historical consumed/planned ratio,
or the historical mean, is used instead.
"""

from __future__ import annotations

from itertools import combinations
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hangarflow.operators.ranking import (exact_median, join_on_keys, number_within_groups,
                                         scalar_row, top_k)
from hangarflow.session import shared_dir

#: Feature columns in model order, with their readable names.
FEATURES = ["ac_typ_code", "aircraft_hours", "aircraft_cycles", "hours_per_cycle", "is_eol",
            "station_code", "duration_days", "planned_parts_count", "planned_cost"]
FEATURE_NAMES = ["Aircraft Type", "Aircraft Hours", "Aircraft Cycles", "Hours per Cycle",
                 "End of Lease", "Station", "Duration (days)", "Planned Parts Count",
                 "Planned Cost"]
#: Numeric features filled with the training median when missing.
MEDIAN_FILLED = ["aircraft_hours", "aircraft_cycles", "hours_per_cycle", "duration_days"]
#: Categorical features and the text that stands for a missing value.
CODED = {"ac_typ": "ac_typ_code", "station": "station_code"}
UNKNOWN = "Unknown"

#: Defaults of a forecast request for inputs it does not give.
REQUEST_DEFAULTS = {"ac_typ": "A320S", "station": "TLLM", "aircraft_hours": 10000.0,
                    "aircraft_cycles": 5000.0, "duration_days": 18.0, "is_eol": 0,
                    "planned_parts_count": 0, "planned_cost": 0.0}

#: Forest settings: 100 trees of depth at most 10, at least 2 rows per leaf,
#: every feature considered at each split, fixed seed.  Each row's place in the trees is
#: kept, so that growing a level doesn't walk the levels above again.
FOREST = dict(numTrees=100, maxDepth=10, minInstancesPerNode=3, featureSubsetStrategy="all",
              seed=42, cacheNodeIds=True)
MIN_TRAINING_ROWS = 10
#: Training rows that one task handles.  They take few bytes but much time, as each row
#: enters every tree, so file sizes would leave them all to one task.
ROWS_PER_TASK = 20_000
#: Folds trained side by side: one forest alone leaves cores idle between its levels.
FOLDS_AT_ONCE = 3
Z95 = 1.96
CONFIDENT_ABOVE = 30.0


class TooFewTrainingRows(ValueError):
    """Raised when there are too few visits with consumption to train on."""


def training_rows(master: DataFrame) -> DataFrame:
    """Master rows of any visit kind with attributed consumption."""
    return master.filter(F.col("consumed_parts_count").isNotNull())


def encode_labels(master: DataFrame) -> DataFrame:
    """Code dictionaries of aircraft type and station, sorted, from 0."""
    rows = training_rows(master)
    values = rows.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.coalesce(F.col(c), F.lit(UNKNOWN)).alias("value"))
        for c in CODED])).alias("d")).select("d.*").distinct()
    # one row per distinct value: bounded by the number of types and stations
    w = Window.partitionBy("feature").orderBy("value")
    return values.withColumn("code", (F.row_number().over(w) - 1).cast("int"))


def _apply_codes(df: DataFrame, dictionaries: DataFrame) -> DataFrame:
    for column, code_col in CODED.items():
        codes = (dictionaries.filter(F.col("feature") == column)
                 .select(F.col("value").alias(f"_{column}_value"), F.col("code").alias(code_col)))
        df = (df.join(codes, F.coalesce(F.col(column), F.lit(UNKNOWN)) == F.col(f"_{column}_value"),
                      "left")
              .drop(f"_{column}_value")
              .withColumn(code_col, F.coalesce(F.col(code_col), F.lit(0)).cast("int")))
    return df


def fill_values(master: DataFrame) -> DataFrame:
    """Exact training medians of the median-filled features, one row per feature."""
    rows = training_rows(master)
    long = rows.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value"))
        for c in MEDIAN_FILLED])).alias("f")).select("f.*")
    return exact_median(long, "value", ["feature"], "fill")


def _fill(df: DataFrame, fills: DataFrame) -> DataFrame:
    medians = scalar_row(fills.agg(*[F.max(F.when(F.col("feature") == c, F.col("fill"))).alias(c)
                                     for c in MEDIAN_FILLED]))
    return df.withColumns({c: F.coalesce(F.col(c).cast("double"), medians[c]) for c in MEDIAN_FILLED})


def training_features(master: DataFrame, dictionaries: DataFrame | None = None,
                      fills: DataFrame | None = None) -> DataFrame:
    """The training matrix: nine coded and filled features and the label."""
    dictionaries = dictionaries if dictionaries is not None else encode_labels(master)
    fills = fills if fills is not None else fill_values(master)
    rows = training_rows(master).select(
        "wpno_i", F.col("consumed_parts_count").cast("bigint").alias("label"), "ac_typ", "station",
        *MEDIAN_FILLED, F.coalesce(F.col("is_eol"), F.lit(0)).cast("int").alias("is_eol"),
        F.coalesce(F.col("planned_parts_count"), F.lit(0)).cast("bigint").alias("planned_parts_count"),
        F.coalesce(F.col("planned_cost").cast("double"), F.lit(0.0)).alias("planned_cost"))
    coded = _fill(_apply_codes(rows, dictionaries), fills)
    return coded.select("wpno_i", "label", *FEATURES)


def standardize_features(features: DataFrame) -> DataFrame:
    """Each feature scaled to zero mean and unit population variance."""
    moments = scalar_row(features.agg(
        *[F.avg(F.col(c).cast("double")).alias(f"m_{c}") for c in FEATURES],
        *[F.stddev_pop(F.col(c).cast("double")).alias(f"d_{c}") for c in FEATURES]))
    scaled = []
    for c in FEATURES:
        d = moments[f"d_{c}"]
        scale = F.when(d > 0, d).otherwise(F.lit(1.0))
        scaled.append(((F.col(c).cast("double") - moments[f"m_{c}"]) / scale).alias(c))
    return features.select("wpno_i", *scaled)


def training_stats(features: DataFrame) -> DataFrame:
    """Count, mean, sample deviation, least and greatest training label."""
    return features.agg(F.count(F.lit(1)).alias("n"),
                        F.avg(F.col("label").cast("double")).alias("label_mean"),
                        F.stddev_samp(F.col("label").cast("double")).alias("label_std"),
                        F.min("label").alias("label_min"), F.max("label").alias("label_max"))


def accuracy_factor(master: DataFrame) -> DataFrame:
    """Median consumed/planned parts ratio over visits with a plan; 1.0 if none."""
    rows = master.filter(F.col("consumed_parts_count").isNotNull()
                         & (F.col("planned_parts_count") > 0))
    ratios = rows.select((F.col("consumed_parts_count").cast("double")
                          / F.col("planned_parts_count").cast("double")).alias("ratio"))
    median = exact_median(ratios, "ratio", alias="_m").scalar()
    return rows.agg(F.count(F.lit(1)).alias("rows_used")).select(
        "rows_used", F.coalesce(median, F.lit(1.0)).alias("factor"))


def request_features(requests: DataFrame, dictionaries: DataFrame) -> DataFrame:
    """Feature rows of forecast requests, with defaults for missing inputs."""
    d = REQUEST_DEFAULTS
    hours = F.coalesce(F.col("aircraft_hours"), F.lit(d["aircraft_hours"]))
    cycles = F.coalesce(F.col("aircraft_cycles"), F.lit(d["aircraft_cycles"]))
    rows = requests.select(
        "request_id",
        F.coalesce(F.col("ac_typ"), F.lit(d["ac_typ"])).alias("ac_typ"),
        F.coalesce(F.col("station"), F.lit(d["station"])).alias("station"),
        hours.alias("aircraft_hours"), cycles.alias("aircraft_cycles"),
        (hours / F.greatest(cycles, F.lit(1.0))).alias("hours_per_cycle"),
        F.when(F.coalesce(F.col("is_eol"), F.lit(0)) != 0, F.lit(1)).otherwise(F.lit(0))
        .cast("int").alias("is_eol"),
        F.coalesce(F.col("duration_days"), F.lit(d["duration_days"])).alias("duration_days"),
        F.coalesce(F.col("planned_parts_count"), F.lit(d["planned_parts_count"]))
        .cast("bigint").alias("planned_parts_count"),
        F.coalesce(F.col("planned_cost").cast("double"), F.lit(d["planned_cost"]))
        .alias("planned_cost"))
    return _apply_codes(rows, dictionaries).select("request_id", *FEATURES)


def forest_pipeline() -> Pipeline:
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="keep")
    forest = RandomForestRegressor(featuresCol="features", labelCol="label", **FOREST)
    return Pipeline(stages=[assembler, forest])


def spread_rows(features: DataFrame) -> DataFrame:
    """The training rows over as many tasks as their number needs, alike rows in one task.

    Growing a forest adds up statistics of every node in every task that has rows of it.  The
    leaves of one shallow tree bring rows together that most trees keep together, so that few
    tasks meet in a node.  Rows of a leaf too large for one task are dealt out by their key.
    Places and order are fixed, since the trees' samples are drawn in that order.
    """
    n = features.count()
    tasks = -(-n // ROWS_PER_TASK)
    if tasks <= 1:
        return features
    rows = features.repartition(tasks, "wpno_i").sortWithinPartitions("wpno_i")
    tree = DecisionTreeRegressor(featuresCol="_v", labelCol="label", predictionCol="_leaf", maxDepth=8, seed=FOREST["seed"])
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="_v", handleInvalid="keep")
    placed = Pipeline(stages=[assembler, tree]).fit(rows).transform(rows)
    # one row per leaf, 256 at most
    before = F.sum("_size").over(Window.orderBy("_leaf").rowsBetween(Window.unboundedPreceding, -1))
    leaves = placed.groupBy("_leaf").agg(F.count(F.lit(1)).alias("_size")).withColumn("_before", F.coalesce(before, F.lit(0)))
    within = F.pmod(F.xxhash64("wpno_i"), F.lit(1 << 20)) / F.lit(1 << 20)
    task = F.floor((F.col("_before") + within * F.col("_size")) * tasks / n).cast("int")
    return (placed.join(F.broadcast(leaves), "_leaf").repartitionById(tasks, task)
            .sortWithinPartitions("wpno_i").select(*features.columns))


def fit_forest(features: DataFrame) -> PipelineModel:
    """Fit the forest; fewer than the minimum training rows is an error."""
    n = features.count()
    if n < MIN_TRAINING_ROWS:
        raise TooFewTrainingRows(
            f"{n} visits with consumption; at least {MIN_TRAINING_ROWS} are needed to train")
    data = features.withColumn("label", F.col("label").cast("double"))
    return forest_pipeline().fit(spread_rows(data))


def fold_assignment(features: DataFrame, k: int) -> DataFrame:
    """Balanced folds fixed by the visit key, not by row order."""
    ranked = number_within_groups(features.withColumn("_h", F.xxhash64("wpno_i")), [],
                                  [F.asc("_h"), F.asc("wpno_i")], "_pos")
    return ranked.withColumn("fold", ((F.col("_pos") - 1) % k).cast("int")).drop("_h", "_pos")


def cross_validate(features: DataFrame) -> DataFrame:
    """R² over k = min(5, n) folds: fold count, mean and population deviation."""
    spark = features.sparkSession
    n = features.count()
    if n < MIN_TRAINING_ROWS:
        raise TooFewTrainingRows(
            f"{n} visits with consumption; at least {MIN_TRAINING_ROWS} are needed to train")
    k = min(5, n)
    shared_dir(spark)  # checkpoints go to the session's shared folder
    # cut the lineage once: every fold fits and scores from the saved rows
    folded = (fold_assignment(features, k).withColumn("label", F.col("label").cast("double"))
              .checkpoint())
    evaluator = RegressionEvaluator(labelCol="label", predictionCol="prediction", metricName="r2")

    def score(fold: int) -> float:
        model = forest_pipeline().fit(spread_rows(folded.filter(F.col("fold") != fold)))
        return float(evaluator.evaluate(model.transform(folded.filter(F.col("fold") == fold))))

    with ThreadPool(FOLDS_AT_ONCE) as pool:
        scores = pool.map(inheritable_thread_target(spark)(score), range(k))
    frame = spark.createDataFrame([(k, s) for s in scores], "folds int, r2 double")
    return frame.groupBy("folds").agg(F.avg("r2").alias("r2_mean"),
                                      F.stddev_pop("r2").alias("r2_std"))


def backtest(earlier: DataFrame, tested: DataFrame) -> DataFrame:
    """Mean errors on the ``tested`` visits after learning from ``earlier`` ones alone.

    Both are master rows.  Compares the forest, the plan times the earlier ratio of consumed
    to planned parts, and the earlier mean.
    """
    dictionaries, fills = encode_labels(earlier), fill_values(earlier)
    model = fit_forest(training_features(earlier, dictionaries, fills))
    label, factor = F.col("label"), scalar_row(accuracy_factor(earlier))["factor"]
    average = training_rows(earlier).agg(F.avg(F.col("consumed_parts_count").cast("double"))).scalar()
    planned = F.col("planned_parts_count") > 0

    def error(forecast: Column) -> Column:
        return F.avg(F.abs(F.bround(forecast, 0) - label))

    scored = (model.transform(training_features(tested, dictionaries, fills))
              .withColumns({"_average": average, "_adjusted": F.when(planned, F.col("planned_parts_count") * factor)}))
    return scored.agg(F.count(F.lit(1)).alias("test_visits"), error(F.col("_average")).alias("average_error"),
                      F.count_if(planned).alias("planned_visits"), error(F.col("_adjusted")).alias("plan_error"),
                      error(F.col("prediction")).alias("model_error"))


def tree_spread(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Mean and population deviation of the per-tree predictions of each row."""
    assembler, forest = model.stages[0], model.stages[-1]
    scored = assembler.transform(features)
    names = []
    for i, tree in enumerate(forest.trees):
        name = f"_tree_{i}"
        scored = tree.copy().setPredictionCol(name).transform(scored)
        names.append(name)
    preds = F.array(*[F.col(n) for n in names])
    n = F.lit(float(len(names)))
    mean = F.aggregate(preds, F.lit(0.0), lambda acc, x: acc + x) / n
    return (scored.withColumn("_p", mean)
            .withColumn("_s", F.sqrt(F.aggregate(preds, F.lit(0.0),
                                                 lambda acc, x: acc + (x - F.col("_p")) * (x - F.col("_p")))
                                     / n))
            .drop(*names, "features"))


def _confidence(p: Column, s: Column) -> Column:
    raw = 100.0 * (1.0 - s / F.greatest(p, F.lit(1.0)))
    return F.bround(F.least(F.greatest(raw, F.lit(0.0)), F.lit(100.0)), 1)


def predict_with_interval(model: PipelineModel, req_features: DataFrame) -> DataFrame:
    """Per request: rounded mean prediction, 95% interval, confidence, spread."""
    spread = tree_spread(model, req_features)
    p, s = F.col("_p"), F.col("_s")
    return spread.select(
        "request_id",
        F.bround(p, 0).cast("bigint").alias("prediction"),
        F.bround(F.greatest(F.lit(0.0), p - Z95 * s), 0).cast("bigint").alias("lower"),
        F.bround(p + Z95 * s, 0).cast("bigint").alias("upper"),
        _confidence(p, s).alias("confidence"),
        F.bround(s, 2).alias("std"))


def feature_importance(model: PipelineModel, k: int = 10) -> DataFrame:
    """Impurity importance per readable feature name, most important first."""
    forest = model.stages[-1]
    values = [float(v) for v in forest.featureImportances.toArray()]
    session = SparkSession.getActiveSession()
    frame = session.createDataFrame(list(zip(FEATURE_NAMES, values)), "feature string, importance double")
    w = Window.orderBy(F.desc("importance"), F.asc("feature"))  # nine rows
    return frame.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)


def _all_present(df: DataFrame, cols: list[str]) -> Column:
    if not cols:
        return F.lit(True)
    cond = F.col(cols[0]).isNotNull()
    for c in cols[1:]:
        cond = cond & F.col(c).isNotNull()
    return cond


def similar_checks(master: DataFrame, workpacks: DataFrame, requests: DataFrame,
                   k: int = 5) -> DataFrame:
    """The k past C-checks with consumption most similar to each request.

    Score: 50 for equal aircraft type, 20 for equal station, 10 for equal
    end-of-lease flag; a null is never equal.  Ties go to the smaller key.

    No request meets every candidate.  A candidate in a request's top k that
    agrees with it on the attribute set A is among the k smallest keys that
    agree on A (any smaller one scores at least as high), and one that agrees
    on nothing is among the k smallest keys overall.  So each request is
    equi-joined, per subset of its attributes (the empty subset included), to
    the k smallest candidates sharing those values: at most 8k rows.
    """
    attrs = ["ac_typ", "station", "is_eol"]
    candidates = (master.filter((F.col("is_c_check") == 1)
                                & F.col("consumed_parts_count").isNotNull())
                  .join(workpacks.select("wpno_i", "wpno"), "wpno_i", "left")
                  .select("wpno_i", "wpno", "ac_registr", "ac_typ", "station", "is_eol",
                          "consumed_parts_count", "consumed_cost"))
    # the empty subset pools the k smallest keys overall, under one shared key
    subsets = [s for n in (0, 1, 2, 3) for s in combinations(attrs, n)]

    def keyed(df: DataFrame, prefix: str) -> Column:
        # one (subset, key) per attribute subset whose attributes are all present
        return F.explode(F.array(*[
            F.when(_all_present(df, [f"{prefix}{a}" for a in s]),
                   F.struct(F.lit(i).alias("subset"),
                            *[(F.col(f"{prefix}{a}") if a in s else F.lit(None)).cast("string")
                              .alias(f"k_{a}") for a in attrs]))
            for i, s in enumerate(subsets)]))

    cand_keys = (candidates.select("*", keyed(candidates, "").alias("key"))
                 .filter(F.col("key").isNotNull()).select("*", "key.*").drop("key"))
    pruned = top_k(cand_keys, ["subset", *[f"k_{a}" for a in attrs]], [F.asc("wpno_i")], k, "_r")
    req = requests.select("request_id", *[F.col(a).alias(f"r_{a}") for a in attrs])
    req_keys = (req.select("*", keyed(req, "r_").alias("key"))
                .filter(F.col("key").isNotNull()).select("*", "key.*").drop("key"))
    pool = (join_on_keys(req_keys, pruned.drop("_r"), ["subset", *[f"k_{a}" for a in attrs]])
            .select("request_id", *candidates.columns, *[f"r_{a}" for a in attrs])
            .dropDuplicates(["request_id", "wpno_i"]))

    def eq(c: str) -> Column:
        return F.coalesce(F.col(f"r_{c}") == F.col(c), F.lit(False))

    score = (F.when(eq("ac_typ"), 50).otherwise(0) + F.when(eq("station"), 20).otherwise(0)
             + F.when(eq("is_eol"), 10).otherwise(0))
    scored = pool.withColumn("similarity_score", score.cast("int"))
    ranked = top_k(scored, ["request_id"], [F.desc("similarity_score"), F.asc("wpno_i")], k)
    return ranked.select("request_id", "rank", "wpno_i", "wpno", "ac_registr", "ac_typ", "station",
                         "consumed_parts_count", "consumed_cost", "similarity_score")


def cost_per_part(master: DataFrame) -> DataFrame:
    """Mean cost per consumed part over C-checks with consumption, one row."""
    checks = master.filter((F.col("is_c_check") == 1) & F.col("consumed_parts_count").isNotNull())
    return checks.agg(
        (F.avg(F.col("consumed_cost").cast("double"))
         / F.avg(F.col("consumed_parts_count").cast("double"))).alias("cost_per_part"))


def confidence_level(confidence: Column) -> Column:
    return (F.when(confidence > 70, F.lit("high")).when(confidence > 50, F.lit("medium"))
            .otherwise(F.lit("low")))


def forecast_budget(forecasts: DataFrame, master: DataFrame) -> DataFrame:
    """Budget, buffer and confidence level implied by each forecast."""
    cpp = cost_per_part(master).scalar()
    return (forecasts.withColumn("cost_per_part", cpp)
            .select("request_id", "cost_per_part",
                    (F.col("predicted_parts").cast("double") * F.col("cost_per_part")).alias("budget"),
                    ((F.col("upper") - F.col("lower")) / 2).cast("bigint").alias("buffer"),  # toward zero
                    confidence_level(F.col("confidence")).alias("confidence_level")))


def forecast_vs_similar(forecasts: DataFrame, similar: DataFrame) -> DataFrame:
    """How far each forecast lies from the mean parts of its similar checks."""
    means = similar.groupBy("request_id").agg(
        F.avg(F.col("consumed_parts_count").cast("double")).alias("similar_mean"))
    m = F.col("similar_mean")
    gap = F.when(m > 0, (F.col("predicted_parts") - m) / m * 100.0).otherwise(F.lit(0.0))
    out = forecasts.select("request_id", "predicted_parts").join(means, "request_id", "left")
    return out.select("request_id", "similar_mean", gap.alias("gap_pct"),
                      F.when(F.abs(F.col("gap_pct")) < 10, F.lit("close"))
                      .when(F.abs(F.col("gap_pct")) < 20, F.lit("moderate"))
                      .otherwise(F.lit("significant")).alias("closeness"))


def choose_forecast(intervals: DataFrame, req_features: DataFrame, stats: DataFrame) -> DataFrame:
    """The forest when confident, else the adjusted plan, else the history.

    ``intervals`` has request_id, p, s; ``stats`` is one row with label_mean,
    label_std and accuracy_factor.
    """
    p, s = F.col("_p"), F.col("_s")
    conf = _confidence(p, s)
    planned = F.col("planned_parts_count")
    history = scalar_row(stats.select("label_mean", "label_std", "accuracy_factor"))
    adjusted = F.bround(planned.cast("double") * history["accuracy_factor"], 0)
    mean, std = history["label_mean"], history["label_std"]
    ml = conf > CONFIDENT_ABOVE
    plan = planned > 0
    method = (F.when(ml, F.lit("ML Model")).when(plan, F.lit("Adjusted Planned Material"))
              .otherwise(F.lit("Historical Average")))
    pred = (F.when(ml, F.bround(p, 0)).when(plan, adjusted).otherwise(F.bround(mean, 0)))
    lower = (F.when(ml, F.bround(F.greatest(F.lit(0.0), p - Z95 * s), 0))
             .when(plan, F.bround(0.8 * adjusted, 0)).otherwise(F.bround(mean - std, 0)))
    upper = (F.when(ml, F.bround(p + Z95 * s, 0))
             .when(plan, F.bround(1.2 * adjusted, 0)).otherwise(F.bround(mean + std, 0)))
    confidence = F.when(ml, conf).when(plan, F.lit(60.0)).otherwise(F.lit(40.0))
    joined = intervals.join(req_features.select("request_id", "planned_parts_count"), "request_id")
    return joined.select("request_id", method.alias("method"),
                         pred.cast("bigint").alias("predicted_parts"),
                         lower.cast("bigint").alias("lower"), upper.cast("bigint").alias("upper"),
                         confidence.alias("confidence"))


def explanation(method: Column, planned: Column, training_rows: Column, factor: Column) -> Column:
    """What a forecast rests on, in words."""
    rows = training_rows.cast("string")
    return (F.when(method == "ML Model", F.concat(F.lit("Prediction based on Random Forest model trained on "), rows, F.lit(" C-checks")))
            .when(method == "Adjusted Planned Material",
                  F.concat(F.lit("Based on planned material ("), planned.cast("string"), F.lit(" parts) adjusted by historical accuracy factor ("),
                           F.round(factor.cast("decimal(28,10)"), 2).cast("string"), F.lit(")")))
            .otherwise(F.concat(F.lit("Based on average material usage from "), rows, F.lit(" historical C-checks"))))


def interpretation(confidence: Column) -> Column:
    """How far to trust a forecast, in words."""
    return (F.when(confidence > 70, F.lit("High Confidence - Strong historical data supports this prediction"))
            .when(confidence > 50, F.lit("Medium Confidence - Moderate historical data available"))
            .otherwise(F.lit("Low Confidence - Limited historical data for this scenario")))


def next_visit_requests(states: DataFrame) -> DataFrame:
    """A forecast request per aircraft from its latest state; ``request_id`` is the registration."""
    given = {"ac_typ": F.col("ac_typ"), "station": F.col("station")}
    return states.select(F.col("ac_registr").alias("request_id"), F.col("wpno_i").alias("latest_wpno_i"),
                         *[F.coalesce(c, F.lit(REQUEST_DEFAULTS[k])).alias(k) for k, c in given.items()],
                         F.col("aircraft_hours").cast("double"), F.col("aircraft_cycles").cast("double"),
                         F.lit(0).alias("is_eol"), F.lit(None).cast("double").alias("duration_days"),
                         F.lit(None).cast("bigint").alias("planned_parts_count"), F.lit(None).cast("double").alias("planned_cost"))


def _sql():
    from hangarflow.operators.master import MASTER_VIEW_SQL

    base = f"WITH master AS ({MASTER_VIEW_SQL}),\ntr AS (SELECT * FROM master WHERE consumed_parts_count IS NOT NULL)"
    dictionaries = """,
dict AS (SELECT feature, value, CAST(row_number() OVER (PARTITION BY feature ORDER BY value) - 1 AS INTEGER) AS code
         FROM (SELECT DISTINCT 'ac_typ' AS feature, coalesce(ac_typ, 'Unknown') AS value FROM tr
               UNION SELECT DISTINCT 'station', coalesce(station, 'Unknown') FROM tr))"""
    features = dictionaries + """,
med AS (SELECT median(aircraft_hours) AS h, median(aircraft_cycles) AS c, median(hours_per_cycle) AS r,
               median(duration_days) AS d FROM tr),
tf AS (SELECT tr.wpno_i, tr.consumed_parts_count AS label,
              coalesce(dt.code, 0) AS ac_typ_code,
              coalesce(tr.aircraft_hours, med.h) AS aircraft_hours,
              coalesce(tr.aircraft_cycles, med.c) AS aircraft_cycles,
              coalesce(tr.hours_per_cycle, med.r) AS hours_per_cycle,
              CAST(coalesce(tr.is_eol, 0) AS INTEGER) AS is_eol,
              coalesce(ds.code, 0) AS station_code,
              coalesce(tr.duration_days, med.d) AS duration_days,
              coalesce(tr.planned_parts_count, 0) AS planned_parts_count,
              coalesce(tr.planned_cost::DOUBLE, 0.0) AS planned_cost
       FROM tr CROSS JOIN med
       LEFT JOIN dict dt ON dt.feature = 'ac_typ' AND dt.value = coalesce(tr.ac_typ, 'Unknown')
       LEFT JOIN dict ds ON ds.feature = 'station' AND ds.value = coalesce(tr.station, 'Unknown'))"""
    scaled = ", ".join(
        f"(tf.{c}::DOUBLE - (SELECT avg({c}::DOUBLE) FROM tf)) / "
        f"CASE WHEN (SELECT stddev_pop({c}::DOUBLE) FROM tf) > 0 "
        f"THEN (SELECT stddev_pop({c}::DOUBLE) FROM tf) ELSE 1 END AS {c}" for c in FEATURES)
    return {
        "encode_labels": base + dictionaries + "\nSELECT * FROM dict",
        "training_features": base + features + "\nSELECT * FROM tf",
        "standardize_features": base + features + f"\nSELECT wpno_i, {scaled} FROM tf",
        "training_stats": base + features + """
SELECT count(*) AS n, avg(label::DOUBLE) AS label_mean, stddev_samp(label::DOUBLE) AS label_std,
       min(label) AS label_min, max(label) AS label_max FROM tf""",
        "accuracy_factor": f"""
WITH master AS ({MASTER_VIEW_SQL})
SELECT count(*) AS rows_used,
       coalesce(median(consumed_parts_count::DOUBLE / planned_parts_count::DOUBLE), 1.0) AS factor
FROM master WHERE consumed_parts_count IS NOT NULL AND planned_parts_count > 0""",
        "request_features": base + dictionaries + """,
r AS (SELECT request_id, coalesce(ac_typ, 'A320S') AS t, coalesce(station, 'TLLM') AS s,
             coalesce(aircraft_hours, 10000.0) AS h, coalesce(aircraft_cycles, 5000.0) AS c,
             coalesce(duration_days, 18.0) AS d,
             CASE WHEN coalesce(is_eol, 0) <> 0 THEN 1 ELSE 0 END AS e,
             coalesce(planned_parts_count, 0) AS pp, coalesce(planned_cost::DOUBLE, 0.0) AS pc
      FROM forecast_requests)
SELECT request_id, coalesce(dt.code, 0) AS ac_typ_code, h AS aircraft_hours, c AS aircraft_cycles,
       h / greatest(c, 1.0) AS hours_per_cycle, CAST(e AS INTEGER) AS is_eol,
       coalesce(ds.code, 0) AS station_code, d AS duration_days, pp AS planned_parts_count,
       pc AS planned_cost
FROM r LEFT JOIN dict dt ON dt.feature = 'ac_typ' AND dt.value = r.t
       LEFT JOIN dict ds ON ds.feature = 'station' AND ds.value = r.s""",
        # brute force: every request against every candidate
        "similar_checks": f"""
WITH master AS ({MASTER_VIEW_SQL}),
c AS (SELECT m.*, w.wpno FROM master m JOIN workpacks w ON w.wpno_i = m.wpno_i
      WHERE m.is_c_check = 1 AND m.consumed_parts_count IS NOT NULL),
s AS (SELECT r.request_id, c.*,
             CAST(CASE WHEN r.ac_typ = c.ac_typ THEN 50 ELSE 0 END
                  + CASE WHEN r.station = c.station THEN 20 ELSE 0 END
                  + CASE WHEN r.is_eol = c.is_eol THEN 10 ELSE 0 END AS INTEGER) AS similarity_score
      FROM forecast_requests r CROSS JOIN c),
k AS (SELECT *, CAST(row_number() OVER (PARTITION BY request_id ORDER BY similarity_score DESC, wpno_i)
                     AS INTEGER) AS rank FROM s)
SELECT request_id, rank, wpno_i, wpno, ac_registr, ac_typ, station, consumed_parts_count,
       consumed_cost, similarity_score
FROM k WHERE rank <= 5""",
    }


#: Equivalent SQL (DuckDB) of the deterministic forecasting steps, by name.
FORECAST_SQL = _sql()
