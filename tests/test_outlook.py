"""Due dates, trend shifts, the report cube and forecast ranges against plain Python."""

import itertools
import os
from datetime import datetime

import numpy as np
import pandas as pd
import pytest

from hangarflow import schemas
from hangarflow.operators import due, shifts
from hangarflow.plans import forecasting, jobs
from tests import fixture
from tests.conftest import data_root


def survival(intervals, days):
    """Share of (length, ended) that last longer, one length after another."""
    share = 1.0
    for length in sorted({n for n, ended in intervals if ended and n <= days}):
        share *= 1 - sum(ended and n == length for n, ended in intervals) / sum(n >= length for n, _ in intervals)
    return share


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_due_dates_equal_brute_force(spark, dataset):
    folder = os.path.join(data_root(), dataset)
    visits = pd.read_parquet(f"{folder}/workpacks.parquet")
    visits = visits[(visits.is_c_check == 1) & visits.ac_registr.notna() & visits.start_date.notna()].sort_values(["start_date", "wpno_i"])
    as_of, by_type, last = visits.start_date.max(), {}, {}
    for aircraft, own in visits.groupby("ac_registr"):
        starts, types = list(own.start_date), list(own.ac_typ.fillna("Unknown"))
        for i, start in enumerate(starts):
            ended = i + 1 < len(starts)
            length = ((starts[i + 1] if ended else as_of) - start).total_seconds() // 1 / 86400
            by_type.setdefault(types[i], []).append((length, ended))
        last[aircraft] = (own.wpno_i.iloc[-1], types[-1], starts[-1], length)
    got = {r.ac_registr: r for r in jobs.next_check_due(spark, folder).collect()}
    assert set(got) == set(last)
    for aircraft, (visit, kind, start, elapsed) in last.items():
        r, known = got[aircraft], by_type[kind]
        now = survival(known, elapsed)
        due_days = next((n for n in sorted({n for n, ended in known if ended}) if survival(known, n) <= now / 2 + 1e-9), None)
        assert (r.wpno_i, r.ac_typ, r.elapsed_days, r.due_days) == (visit, kind, pytest.approx(elapsed), pytest.approx(due_days))
        assert r.chance_1y == pytest.approx(1 - survival(known, elapsed + 365) / now, abs=1e-9)
        assert r.due_date is None if due_days is None else r.due_date > as_of


def test_aircraft_with_one_check_are_waiting(spark):
    rows = [(1, "a", "X1", None, "S", fixture.d("2020-01-01"), None, 1, 0, 0, None, None),
            (2, "a", "X1", None, "S", fixture.d("2021-01-01"), None, 1, 0, 0, None, None)]
    workpacks = spark.createDataFrame(rows, schemas.WORKPACKS)
    got = due.next_check_due(workpacks).collect()
    assert [(r.wpno_i, r.ac_typ, r.elapsed_days, r.due_days, r.chance_1y) for r in got] == [(2, "Unknown", 0.0, 366.0, 0.0)]
    alone = due.next_check_due(workpacks.limit(1)).collect()
    assert [(r.due_days, r.chance_1y) for r in alone] == [(None, 0.0)]
    assert due.next_check_due(workpacks.limit(0)).count() == 0


def test_best_cuts_equal_brute_force():
    draw = np.random.default_rng(2)
    for n in range(6, 13):
        for _ in range(25):
            values = draw.integers(0, 3, n) + draw.choice([0, 5]) * (np.arange(n) > n // 2)
            penalty = 4 * np.log(n) * np.mean(np.diff(values) ** 2) / 2
            found = []
            for k in range(n // 3):
                for cuts in itertools.combinations(range(3, n - 2), k):
                    edges = [0, *cuts, n]
                    if min(np.diff(edges)) >= 3:
                        cost = sum(((values[a:b] - values[a:b].mean()) ** 2).sum() for a, b in zip(edges, edges[1:]))
                        found.append((round(cost + penalty * k, 9), k, cuts))
            assert shifts.best_cuts(values.astype(float)) == min(found)[2]


def test_planted_shift_is_found_and_flat_series_stay_whole(spark):
    draw = np.random.default_rng(4)
    rows = [(1, kind, datetime(2019 + m // 12, m % 12 + 1, 1 + i), float(draw.normal(50, 3) + (20 if kind == "A" and m >= 14 else 0)), None, 7)
            for kind in "AB" for m in range(30) for i in range(3)]
    rows += [(0, "A", datetime(2019, 1, 1), 1e9, None, 7), (1, None, None, 1e9, None, 7)]
    master = spark.createDataFrame(rows, "is_c_check int, ac_typ string, start_date timestamp_ntz, planning_accuracy double, "
                                         "consumed_cost decimal(28,2), consumed_parts_count long")
    got = {(r.ac_typ, r.metric, r.run): r for r in shifts.find_trend_shifts(master).collect()}
    assert set(got) >= {("A", "accuracy", 1), ("A", "accuracy", 2), ("B", "accuracy", 1), ("B", "parts", 1), ("All", "parts", 1)}
    assert ("A", "accuracy", 3) not in got and ("B", "accuracy", 2) not in got and ("A", "cost", 1) not in got
    second = got["A", "accuracy", 2]
    assert (second.first_month, second.last_month, second.months) == ("2020-03", "2021-06", 16) and 16 < second.change < 24
    assert got["B", "parts", 1].level == 7 and got["B", "parts", 1].change is None


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_report_cube_equals_each_selection(spark, dataset):
    folder = os.path.join(data_root(), dataset)
    checks = jobs.master_view(spark, folder).filter("is_c_check = 1").toPandas()
    checks["year"] = pd.to_datetime(checks.start_date).dt.strftime("%Y")
    keys = ["ac_typ", "check_type", "station", "year"]
    got = jobs.report_cube(spark, folder).toPandas().set_index(keys)
    assert got.index.is_unique
    selections = 0
    for mix in itertools.product([False, True], repeat=4):
        by = [k for k, chosen in zip(keys, mix) if chosen]
        for value, own in checks.groupby(by) if by else [((), checks)]:
            named = dict(zip(by, value))
            r = got.loc[tuple(named.get(k, "All") for k in keys)]
            selections += 1
            both = own.consumed_parts_count.notna() & own.planned_parts_count.notna()
            assert (r.checks, r.comparable, r.consumed_cost, r.cost_variance) == (
                len(own), both.sum(), own.consumed_cost.dropna().sum(), own.cost_variance.dropna().sum())
            assert r.avg_accuracy == pytest.approx(own.planning_accuracy.astype(float).mean(), nan_ok=True)
    assert selections == len(got)


def test_forecast_ranges_hold_the_actual_count(spark, tmp_path):
    out = str(tmp_path / "ranges")
    got = forecasting.calibrate_forecast_ranges(spark, os.path.join(data_root(), "sf0.01"), out).toPandas()
    assert len(got) > 20 and got.wpno_i.is_unique
    assert ((got.lower >= 0) & (got.lower <= got.predicted) & (got.predicted <= got.upper)).all()
    assert (got.inside == ((got.lower <= got.actual) & (got.actual <= got.upper))).all() and got.inside.mean() > 0.8
    asked = spark.read.parquet(f"{out}/requests")
    assert asked.count() == spark.read.parquet(os.path.join(data_root(), "sf0.01", "forecast_requests.parquet")).count()
    assert asked.filter("not (0 <= lower and lower <= predicted and predicted <= upper)").count() == 0
