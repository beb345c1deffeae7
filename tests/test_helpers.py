"""Ranking, medians, histograms and label expressions against brute force."""

import random
import statistics

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from hangarflow.functions.columns import (check_label, check_type_category, compact_currency,
                                          compact_number, percent_label)
from hangarflow.operators.histogram import equal_width_histogram
from hangarflow.operators.ranking import exact_median, number_within_groups, top_k


@pytest.fixture(scope="module")
def skewed(spark):
    rnd = random.Random(7)
    # one hot group holds a third of the rows; values repeat to force ties
    rows = [(0 if i % 3 == 0 else rnd.randint(1, 40), rnd.randint(0, 50), i) for i in range(3000)]
    rows += [(None, 5, 99999), (7, None, 99998)]
    return spark.createDataFrame(rows, "g int, v int, id int")


def test_number_within_groups_equals_window(skewed):
    order = [F.desc_nulls_last("v"), F.asc("id")]
    got = number_within_groups(skewed.repartition(7), ["g"], order).select("g", "id", "rank")
    w = Window.partitionBy("g").orderBy(*order)
    want = skewed.select("g", "id", F.row_number().over(w).alias("rank"))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_number_without_groups(skewed):
    got = number_within_groups(skewed, [], [F.asc("id")]).orderBy("rank").select("id").collect()
    assert [r.id for r in got] == sorted(r.id for r in skewed.select("id").collect())


def test_top_k_equals_brute_force(skewed):
    got = top_k(skewed, ["g"], [F.desc_nulls_last("v"), F.asc("id")], 3).select("g", "id", "rank")
    groups = {}
    for r in skewed.collect():
        groups.setdefault(r.g, []).append(r)
    want = []
    for g, rows in groups.items():
        rows.sort(key=lambda r: (r.v is None, -(r.v or 0), r.id))
        want += [(g, r.id, i + 1) for i, r in enumerate(rows[:3])]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)


def test_exact_median(skewed):
    got = {r.g: r.m for r in exact_median(skewed, "v", ["g"], "m").collect()}
    groups = {}
    for r in skewed.collect():
        if r.v is not None:
            groups.setdefault(r.g, []).append(r.v)
    assert got == pytest.approx({g: statistics.median(v) for g, v in groups.items()})
    overall = exact_median(skewed, "v").collect()[0][0]
    assert overall == statistics.median([r.v for r in skewed.collect() if r.v is not None])


def test_histogram_bins_and_edges(spark):
    df = spark.createDataFrame([(1, 0.0), (1, 10.0), (1, 5.0), (1, 10.0), (2, 3.0), (2, 3.0),
                                (3, None)], "k int, x double")
    h = {(r.k, r.bin): r for r in equal_width_histogram(df, "x", 4, ["k"]).collect()}
    assert sorted(h) == [(1, 0), (1, 1), (1, 2), (1, 3), (2, 0)]
    assert [h[(1, b)]["count"] for b in range(4)] == [1, 0, 1, 2]
    assert h[(1, 3)].bin_hi == 10.0 and h[(1, 1)].bin_lo == 2.5
    assert h[(2, 0)]["count"] == 2 and h[(2, 0)].bin_lo == h[(2, 0)].bin_hi == 3.0


def test_histogram_counts_sum_to_values(spark):
    rnd = random.Random(3)
    df = spark.createDataFrame([(rnd.uniform(-50, 50),) for _ in range(500)], "x double")
    rows = equal_width_histogram(df, "x", 20).collect()
    assert len(rows) == 20 and sum(r["count"] for r in rows) == 500


def test_compact_labels(spark):
    df = spark.createDataFrame([(1_250_000.0,), (-12_500.0,), (999.6,), (1_500.0,), (None,),
                                (12.5,), (1_234_567_890.0,)], "v double")
    got = [r[0] for r in df.select(compact_currency("v")).collect()]
    assert got == ["€1.2M", "-€12K", "€1,000", "€1.5K", "N/A", "€12", "€1234.6M"]
    assert [r[0] for r in df.select(compact_number("v")).collect()][:3] == ["1.2M", "-12K", "1,000"]
    assert [r[0] for r in df.select(percent_label("v")).collect()][4] == "N/A"


def test_fixed_currency_label(spark):
    from hangarflow.functions.columns import currency_label

    df = spark.createDataFrame([(1234.5,), (-12.0,), (None,)], "v double")
    assert [r[0] for r in df.select(currency_label("v")).collect()] == ["€1,234.50", "-€12.00", "N/A"]


def test_check_type_categories(spark):
    df = spark.createDataFrame([("72M",), ("C-24M",), ("6Y",), ("2Y",), ("EOL",), (None,)], "c string")
    got = [r[0] for r in df.select(check_type_category("c")).collect()]
    assert got == ["6-year", "4-year", "6-year", "2-year", "Other", "Unknown"]


def test_check_label(spark):
    from datetime import datetime

    df = spark.createDataFrame([("A/H-1", "QA-X", "NB220", datetime(2021, 3, 4, 5, 6)),
                                ("B/H-2", None, None, None)],
                               "wpno string, ac_registr string, ac_typ string, start_date timestamp_ntz")
    got = [r[0] for r in df.select(check_label()).collect()]
    assert got == ["A/H-1 - QA-X (NB220) - 2021-03-04", "B/H-2 - nan (nan) - N/A"]


def test_numbering_carries_across_partitions(spark, skewed):
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "23")
        order = [F.asc("v"), F.asc("id")]
        got = number_within_groups(skewed, ["g"], order).select("g", "id", "rank")
        w = Window.partitionBy("g").orderBy(*order)
        want = skewed.select("g", "id", F.row_number().over(w).alias("rank"))
        assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
    finally:
        spark.conf.set(key, before)
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_scale_settings_bounds():
    from hangarflow.session import scale_settings

    small = scale_settings(10 * 2**20, 8)
    assert int(small["spark.sql.shuffle.partitions"]) == 24
    big = scale_settings(100 * 2**40, 8000)
    assert 24000 <= int(big["spark.sql.shuffle.partitions"]) <= 800000


def test_numbering_holds_with_adaptive_coalescing(spark):
    rnd = random.Random(21)
    rows = [(rnd.randint(0, 3), rnd.random(), i) for i in range(60000)]
    df = spark.createDataFrame(rows, "g int, v double, id int").repartition(16)
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        order = [F.desc("v"), F.asc("id")]
        got = number_within_groups(df, ["g"], order).select("g", "id", "rank")
        w = Window.partitionBy("g").orderBy(*order)
        want = df.select("g", "id", F.row_number().over(w).alias("rank"))
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_median_of_mostly_equal_values(spark):
    values = [5.0] * 900 + [float(i) for i in range(100)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    assert exact_median(df, "v").collect()[0][0] == statistics.median(values)
    assert exact_median(df.limit(0), "v").collect() == []


def test_saved_model_tag_ignores_the_working_folder(monkeypatch, tmp_path):
    from hangarflow.session import dataset_tag

    tag = dataset_tag("s3a://bucket/data")
    monkeypatch.chdir(tmp_path)
    assert dataset_tag("s3a://bucket/data/") == tag


def test_command_line_options_follow_declared_types():
    from hangarflow.cli import typed_options
    from hangarflow.plans import forecasting, jobs

    assert typed_options(jobs.filter_checks, {"check_type": "320"}) == {"check_type": "320"}
    assert typed_options(forecasting.train_material_model, {"refit": "false"}) == {"refit": False}
