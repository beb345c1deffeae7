"""Part kits, plan corrections, part demand and hangar stays against plain Python."""

import os
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from hangarflow.operators import kits, stays
from hangarflow.plans import jobs
from tests import fixture
from tests.conftest import data_root
from tests.test_outlook import survival


def closed_sets(checks):
    """Every intersection of the part sets of some checks."""
    found = set()
    for parts in checks.values():
        found |= {parts} | {parts & other for other in found}
    return found


def expected_kits(lines):
    """Kits of (type, check, part, cost) rows: {(type, parts): (checks, share, confidence, cost)}."""
    out = {}
    for kind in {line[0] for line in lines}:
        own = [line for line in lines if line[0] == kind and line[2] is not None]
        checks = {c: frozenset(p for _, check, p, _ in own if check == c) for c in {line[1] for line in own}}
        for kit in closed_sets(checks):
            at = {c for c, parts in checks.items() if kit <= parts}
            if len(kit) > 1 and len(at) >= 3 and len(at) * 20 >= len(checks):
                common = max(sum(p in parts for parts in checks.values()) for p in kit)
                cost = sum(float(price or 0) for _, c, p, price in own if c in at and p in kit)
                out[kind, tuple(sorted(kit))] = (len(at), len(at) / len(checks) * 100, len(at) / common * 100, cost / len(at))
    return out


def check_kits(issued):
    want = expected_kits([tuple(r) for r in issued.select("ac_typ", "wpno_i", "partno", "consumed_cost").collect()])
    got = {(r.ac_typ, tuple(r.parts)): r[2:] for r in kits.find_part_kits(issued).collect()}
    assert set(got) == set(want)
    for kit, values in want.items():
        assert got[kit] == pytest.approx(values)
    return got


def test_kits_of_random_checks_equal_brute_force(spark):
    draw, rows = random.Random(5), []
    for check in range(70):
        kind = "A" if check < 62 else "B"
        parts = {p for p in "abcdefgh" if draw.random() < 0.35} | ({"k1", "k2", "k3", ""} if check % 9 == 0 else set())
        rows += [(kind, check, p, draw.choice([None, 1.5, -2.0, 10.0])) for p in parts for _ in range(draw.choice([1, 1, 3]))]
        rows.append((kind, check, None, 100.0))
    issued = spark.createDataFrame(rows, "ac_typ string, wpno_i long, partno string, consumed_cost double")
    got = check_kits(issued)
    assert len(got) > 50 and ("A", ("", "k1", "k2", "k3")) in got
    assert kits.find_part_kits(issued.limit(0)).count() == 0


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_kits_equal_brute_force(spark, dataset):
    check_kits(jobs.issued_lines_by_type(spark, os.path.join(data_root(), dataset)))


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_corrections_and_demand_equal_brute_force(spark, dataset):
    folder = os.path.join(data_root(), dataset)
    visits = jobs.load_workpacks(spark, folder).toPandas()
    recon = jobs.reconcile_parts(spark, folder).toPandas().merge(visits[["wpno_i", "ac_typ"]], on="wpno_i")
    recon = recon[recon.ac_typ.notna()]
    got = {(r.ac_typ, r.partno): r for r in jobs.plan_corrections(spark, folder).collect()}
    assert set(got) == set(zip(recon.ac_typ, recon.partno))
    for kind, own in recon.groupby("ac_typ"):
        checks, wrong = own.wpno_i.nunique(), []
        for part, rows in own.groupby("partno"):
            r = got[kind, part]
            unused = rows.planned_cost[rows.category == "Planned Only (Not Used)"].sum()
            unplanned = rows.consumed_cost[rows.category == "Used (Not Planned)"].sum()
            assert (r.checks, r.planned_checks, r.used_checks) == (checks, (rows.planned_qty > 0).sum(), (rows.consumed_qty > 0).sum())
            assert (r.unused_cost, r.unplanned_cost) == (unused, unplanned)
            assert (r.avg_planned_qty, r.suggested_qty) == pytest.approx((float(rows.planned_qty.sum()) / checks, float(rows.consumed_qty.sum()) / checks))
            wrong.append((-abs(unused) - abs(unplanned), part.encode()))
        assert [p.encode() for _, p in sorted((got[kind, p.decode()].priority, p.decode()) for _, p in wrong)] == [p for _, p in sorted(wrong)]

    station = dict(zip(visits.wpno_i, visits.station))
    lengths, want = {}, {}
    from hangarflow.operators.due import check_intervals
    for r in check_intervals(jobs.load_workpacks(spark, folder)).collect():
        lengths.setdefault(r.ac_typ, []).append((r.seconds / 86400, r.ended))
    for plane in jobs.next_check_due(spark, folder).collect():
        known = lengths[plane.ac_typ]
        chances = [1 - survival(known, plane.elapsed_days + h) / survival(known, plane.elapsed_days) for h in (90, 365)]
        for (kind, part), r in got.items():
            if kind == plane.ac_typ and r.suggested_qty > 0:
                n, *qty = want.get((station[plane.wpno_i], part), (0, 0, 0))
                want[station[plane.wpno_i], part] = (n + 1, *[q + c * r.suggested_qty for q, c in zip(qty, chances)])
    demand = {(r.station, r.partno): r[2:] for r in jobs.forecast_part_demand(spark, folder).collect()}
    assert set(demand) == set(want)
    for key, values in want.items():
        assert demand[key] == pytest.approx(values, abs=1e-9) and 0 <= demand[key][1] <= demand[key][2]


def expected_stays(visits):
    """Visits joined while any two of one aircraft and station share a moment."""
    groups = [[v] for v in visits.itertuples()]
    placed = lambda v: isinstance(v.ac_registr, str) and v.end_date >= v.start_date
    meet = lambda a, b: (placed(a) and placed(b) and (a.ac_registr, a.station) == (b.ac_registr, b.station)
                         and a.start_date <= b.end_date and b.start_date <= a.end_date)
    merged = True
    while merged:
        merged = False
        for i, group in enumerate(groups):
            for other in groups[i + 1:]:
                if any(meet(a, b) for a in group for b in other):
                    group += other
                    groups.remove(other)
                    merged = True
    return {min(v.wpno_i for v in g): sorted(v.wpno_i for v in g) for g in groups}


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_stays_count_shared_movements_once(spark, dataset):
    folder = os.path.join(data_root(), dataset)
    visits = jobs.load_workpacks(spark, folder).toPandas()
    got = {r.stay_id: r for r in jobs.reconcile_hangar_stays(spark, folder).collect()}
    want = expected_stays(visits)
    assert {k: r.wpno_is for k, r in got.items()} == want
    master = jobs.master_view(spark, folder).toPandas().set_index("wpno_i")
    none = lambda value: None if pd.isna(value) else value
    kept = jobs.load_consumption(spark, folder).filter("wpno_i is null").groupBy("movement_id").agg(
        F.count("*").alias("n"), F.sum("average_price").alias("cost")).toPandas().set_index("movement_id")
    booked = jobs.match_direct(spark, folder).groupBy("wpno_i").count().toPandas().set_index("wpno_i")["count"].to_dict()
    by_time = {}
    for r in jobs.match_narrow(spark, folder).collect():
        by_time.setdefault(r.wpno_i, set()).add(r.movement_id)
    for stay, members in want.items():
        r = got[stay]
        if len(members) == 1:
            m = master.loc[stay]
            assert (r.planned_parts_count, r.planned_cost, r.consumed_parts_count, r.consumed_cost) == tuple(
                map(none, (m.planned_parts_count, m.planned_cost, m.consumed_parts_count, m.consumed_cost)))
            assert r.planning_accuracy == pytest.approx(none(m.planning_accuracy))
        else:
            shared = set().union(*[by_time.get(v, set()) for v in members])
            assert (r.consumed_parts_count or 0) == sum(booked.get(v, 0) for v in members) + kept.loc[list(shared)].n.sum()
            plans = master.loc[members].planned_parts_count.dropna()
            assert r.planned_parts_count == (plans.sum() if len(plans) else None)


def test_stays_link_through_further_visits(spark, tmp_path):
    d = fixture.d
    rows = [(1, "A", "S", d("2021-01-01"), d("2021-01-20")), (2, "A", "S", d("2021-01-02"), d("2021-01-03")),
            (3, "A", "S", d("2021-01-20"), d("2021-01-25")), (4, "A", "S", d("2021-01-26"), d("2021-01-27")),
            (5, "A", "T", d("2021-01-01"), d("2021-01-20")), (6, None, "S", d("2021-01-01"), d("2021-01-20")),
            (7, "A", "S", d("2021-01-10"), d("2021-01-01")), (8, "A", "S", None, d("2021-01-20"))]
    visits = spark.createDataFrame(rows, "wpno_i long, ac_registr string, station string, start_date timestamp_ntz, end_date timestamp_ntz")
    assert {r.wpno_i: r.stay_id for r in stays.hangar_stays(visits).collect()} == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 6, 7: 7, 8: 8}
