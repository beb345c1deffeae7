"""Broken rules and daily summaries of movements against pandas."""

import os

import numpy as np
import pandas as pd
import pytest

from hangarflow.plans import jobs
from hangarflow.sources import summaries
from hangarflow.sources.ingest import REQUIRED
from tests.conftest import data_root

ROLES = {"workpacks": "workpacks", "utilization": "utilization", "consumption": "consumption", "planned_material": "planned"}


def falling(readings):
    """Readings with fewer hours than the aircraft had on its latest earlier date with hours."""
    count = 0
    for r in readings.dropna(subset=["ac_registr", "date", "tah"]).itertuples():
        before = readings[(readings.ac_registr == r.ac_registr) & (readings.date < r.date) & readings.tah.notna()]
        count += len(before) > 0 and r.tah < before[before.date == before.date.max()].tah.max()
    return count


@pytest.mark.parametrize("dataset", ["sf0.001", "sf0.01", "odd"])
def test_broken_rules_equal_brute_force(spark, dataset, tmp_path):
    folder, out = os.path.join(data_root(), dataset), str(tmp_path / "quarantine")
    tables = {name: pd.read_parquet(f"{folder}/{name}.parquet") for name in ROLES}
    got = {(r.table_name, r.rule): r for r in jobs.check_data_quality(spark, folder, out).collect()}
    want = {("workpacks", "ends before start"): (tables["workpacks"].end_date < tables["workpacks"].start_date).sum(),
            ("utilization", "falling hours"): falling(tables["utilization"])}
    for name, rows in tables.items():
        want[name, "missing value"] = rows[REQUIRED[ROLES[name]]].isna().any(axis=1).sum()
        want[name, "repeated row"] = rows.duplicated().sum()
        if name in ("consumption", "planned_material"):
            want[name, "unknown visit"] = (rows.wpno_i.notna() & ~rows.wpno_i.isin(tables["workpacks"].wpno_i)).sum()
    assert {k: r.violations for k, r in got.items()} == want
    for (name, rule), r in got.items():
        assert r.rows == len(tables[name]) and r.violation_pct == pytest.approx(100 * r.violations / r.rows)
        aside = spark.read.parquet(f"{out}/{name}").filter(f"array_contains(rules, '{rule}')")
        assert (aside.selectExpr("sum(copies)").first()[0] or 0) == r.violations


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_rolling_profiles_are_close_to_exact(spark, dataset):
    folder = os.path.join(data_root(), dataset)
    rows = pd.read_parquet(f"{folder}/consumption.parquet")
    rows = rows[rows.posted_at.notna()]
    month = rows.posted_at.dt.year * 12 + rows.posted_at.dt.month - 1
    got = jobs.profile_movements_by_period(spark, folder).toPandas()
    assert len(got) == month.nunique() * len(rows.columns)
    off = []
    for r in got.itertuples():
        last = int(r.month[:4]) * 12 + int(r.month[5:]) - 1
        values = rows[(month <= last) & (month > last - 12)][r.column_name]
        exact = values.nunique()
        assert (r.rows, r.nulls) == (len(values), values.isna().sum())
        off.append(abs(r.distinct_values - exact) / max(exact, 1))
        values = values.dropna()
        if r.column_name not in ("qty", "average_price") or values.empty:
            assert np.isnan(r.median) and np.isnan(r.p95)
            continue
        for share, value in ((0.5, r.median), (0.95, r.p95)):
            assert (values.astype(float) < value).mean() <= share + 0.01 and (values.astype(float) <= value).mean() >= share - 0.01
    assert max(off) < 0.1 and np.mean(np.array(off) < 0.05) >= 0.95


def test_late_rows_add_to_their_own_day(spark, tmp_path):
    store, columns = str(tmp_path / "days"), "day string, part string, qty double"
    add = lambda rows: (summaries.summarize_days(spark.createDataFrame(rows, columns).selectExpr("to_timestamp_ntz(day) as posted", "part", "qty"),
                                                 "posted", ("qty",)).write.mode("append").parquet(store))
    add([("2021-01-01", "a", 1.0), ("2021-01-02", "b", None), ("2021-01-03", "", 9.0), (None, "z", 5.0)])
    before = {r.day for r in spark.read.parquet(store).collect()}
    add([("2021-01-02", "a", 3.0), ("2021-01-02", "c", 4.0)])
    days = spark.read.parquet(store)
    assert {r.day for r in days.collect()} == before and days.filter("day != '2021-01-02'").count() == 6
    first = summaries.profile(summaries.add_up(days.filter("day <= '2021-01-02'")), ("qty",))
    got = {r.column_name: (r.rows, r.nulls, r.distinct_values, r.median) for r in first.collect()}
    assert got["part"] == (4, 0, 3, None) and got["qty"] == (4, 1, 3, 3.0)
    by_day = {(str(r.day), r.column_name): r for r in summaries.profile(summaries.add_up(days, "day"), ("qty",)).collect()}
    assert by_day["2021-01-03", "part"].distinct_values == 1
