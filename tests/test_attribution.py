import os
import tempfile

import pytest
from pyspark.sql import functions as F

from hangarflow.operators import aggregates, asof, master, matching
from hangarflow.plans import jobs
from hangarflow.sources.tables import Tables, kept_lines, typed_workpacks
from tests import fixture
from tests.compare import assert_matches_sql, duck
from tests.conftest import data_root


@pytest.fixture(scope="module")
def fx(spark):
    folder = tempfile.mkdtemp(prefix="fixture-")
    return Tables(spark, fixture.write(spark, folder))


def rows_by_key(df, key="wpno_i"):
    return {r[key]: r.asDict() for r in df.collect()}


def test_master_view_hand_worked(fx):
    m = rows_by_key(fx.master)
    assert set(m) == {1, 2, 3, 4, 5, 6}
    expected = {
        # wpno_i: hours, hours/cycle, tier, parts, qty, cost, rotable cost, planned, planned cost, accuracy
        1: (1200.0, 2.0, 0, 3, 4, 650, 500, 2, 140, 50.0),
        2: (3000.0, 3.0, 1, 1, 3, 30, 0, 1, 30, 100.0),
        3: (3000.0, 3.0, 1, 1, 3, 30, 0, None, None, None),
        4: (50.0, None, 2, 1, 1, 70, 70, None, None, None),
        5: (None, None, 3, 3, 8, 140, 70, 1, 20, -100.0),
        6: (None, None, None, None, None, None, None, None, None, None),
    }
    cols = ["aircraft_hours", "hours_per_cycle", "match_tier", "consumed_parts_count", "consumed_qty",
            "consumed_cost", "rotable_cost", "planned_parts_count", "planned_cost", "planning_accuracy"]
    for key, values in expected.items():
        got = tuple(None if m[key][c] is None else float(m[key][c]) for c in cols)
        want = tuple(None if v is None else float(v) for v in values)
        assert got == want, (key, got, want)
    assert m[1]["consumption_matched_by"] == "WPNO_I"
    assert m[5]["consumption_matched_by"] == "TIME+STATION+RECEIVER"
    assert m[6]["consumption_validated"] is False


def test_asof_sources(fx):
    a = rows_by_key(asof.utilization_asof(fx.workpacks, fx.utilization))
    assert a[1]["source"] == "before_start" and a[1]["aircraft_cycles"] == 600.0
    assert a[2]["source"] == "earliest" and a[2]["reading_date"] is not None
    assert a[4]["source"] == "earliest" and a[4]["reading_date"] is None
    assert a[5]["source"] is None and a[6]["source"] is None


def test_narrow_tiers_and_pairs(fx):
    pairs = matching.match_narrow(fx.workpacks, fx.kept).collect()
    got = sorted((r.wpno_i, r.movement_id, r.match_tier) for r in pairs)
    assert got == [(2, 6, 1), (3, 6, 1), (4, 7, 2), (5, 6, 3), (5, 7, 3), (5, 8, 3)]


def test_interval_binning_equals_plain_range_join(fx, spark):
    pairs = matching.match_interval(fx.workpacks, fx.kept)
    visits = fx.workpacks.alias("v")
    lines = fx.kept.filter(F.col("wpno_i").isNull()).alias("k")
    direct = fx.kept.filter(F.col("wpno_i").isNotNull()).select("wpno_i").distinct()
    brute = (visits.join(direct, "wpno_i", "left_anti").alias("v")
             .join(lines, (F.col("v.station") == F.col("k.station"))
                   & F.col("k.del_date").between(F.col("v.start_date"), F.col("v.end_date")))
             .select(F.col("v.wpno_i"), F.col("k.movement_id")))
    assert sorted(map(tuple, pairs.select("wpno_i", "movement_id").collect())) == \
        sorted(map(tuple, brute.collect()))


def test_kept_lines_exact_modes(fx):
    ids = {r.movement_id for r in fx.kept.collect()}
    assert 4 not in ids and 11 not in ids and len(ids) == 9


def test_duration_days(spark):
    w = typed_workpacks(fixture.frames(spark)["workpacks"])
    durations = {r.wpno_i: r.duration_days for r in w.collect()}
    assert durations[1] == 10.0 and durations[6] is None


def test_one_master_row_per_visit_at_scale_of_data(spark):
    t = Tables(spark, os.path.join(data_root(), "sf0.01"))
    m = t.master
    assert m.count() == m.select("wpno_i").distinct().count() == t.workpacks.count()


def test_results_do_not_depend_on_partitioning(spark):
    t = Tables(spark, os.path.join(data_root(), "odd"))
    before = sorted(map(tuple, matching.matched_consumption(t.workpacks, t.kept).collect()), key=str)
    shuffled = t.kept.repartition(13, "partno")
    after = sorted(map(tuple, matching.matched_consumption(t.workpacks.repartition(3), shuffled)
                       .collect()), key=str)
    assert before == after


ORACLES = [
    ("utilization_asof", lambda t: asof.utilization_asof(t.workpacks, t.utilization),
     asof.UTILIZATION_ASOF_SQL),
    ("match_direct", lambda t: matching.match_direct(t.workpacks, t.kept), matching.MATCH_DIRECT_SQL),
    ("match_interval", lambda t: matching.match_interval(t.workpacks, t.kept),
     matching.MATCH_INTERVAL_SQL),
    ("match_narrow", lambda t: matching.match_narrow(t.workpacks, t.kept), matching.MATCH_NARROW_SQL),
    ("matched_consumption", lambda t: matching.matched_consumption(t.workpacks, t.kept),
     matching.MATCHED_CONSUMPTION_SQL),
    ("planned_by_workpack", lambda t: aggregates.planned_by_workpack(t.planned),
     aggregates.PLANNED_BY_WORKPACK_SQL),
    ("master_view", lambda t: t.master, master.MASTER_VIEW_SQL),
]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,build,sql", ORACLES, ids=[o[0] for o in ORACLES])
def test_matches_equivalent_sql(spark, dataset, name, build, sql):
    folder = os.path.join(data_root(), dataset)
    assert_matches_sql(build(Tables(spark, folder)), duck(folder), sql)


def test_fixture_matches_equivalent_sql(spark, fx):
    con = duck(fx.tables_dir)
    assert_matches_sql(fx.master, con, master.MASTER_VIEW_SQL)


def test_asof_random_readings_match_brute_force(spark, tmp_path):
    import random
    from datetime import datetime, timedelta

    from hangarflow import schemas

    rnd = random.Random(5)
    base = datetime(2019, 1, 1)
    readings, visits = [], []
    # made up: one aircraft with most readings and visits, gaps of months, same-day
    # readings before and after the start, repeated dates and undated readings
    for i in range(1500):
        reg = "HOT" if i % 3 else rnd.choice(["A1", "A2"])
        when = None if rnd.random() < 0.02 else base + timedelta(days=rnd.choice(
            [rnd.randint(0, 40), rnd.randint(200, 260), rnd.randint(700, 720)]), hours=rnd.choice([0, 0, 9]))
        readings.append((reg, when, float(rnd.randint(0, 500)) if rnd.random() > 0.05 else None,
                         float(rnd.randint(0, 50))))
    for k in range(300):
        reg = "HOT" if k % 2 else rnd.choice(["A1", "A2", "NONE"])
        start = base + timedelta(days=rnd.randint(-30, 800))
        visits.append((k, f"V{k}", reg, "T", "S", start, start + timedelta(days=10), 1, 0, 0, None, None))
    util = spark.createDataFrame(readings, schemas.UTILIZATION)
    wp = spark.createDataFrame(visits, schemas.WORKPACKS)
    folder = str(tmp_path)
    util.coalesce(2).write.parquet(f"{folder}/utilization.parquet")
    wp.coalesce(1).write.parquet(f"{folder}/workpacks.parquet")
    t = Tables(spark, folder)
    assert_matches_sql(asof.utilization_asof(t.workpacks, t.utilization), duck(folder),
                       asof.UTILIZATION_ASOF_SQL)
