"""Settled and scored attribution, registrations and the refreshed master view."""

import os
import random

import pytest
from pyspark.sql import functions as F

from hangarflow import schemas
from hangarflow.operators import matching, refresh, registrations, settling
from hangarflow.plans import jobs
from hangarflow.session import new_output_dir
from hangarflow.sources.tables import Tables
from tests import fixture
from tests.conftest import data_root


def greatest_matching(wanted, room):
    """Size of a greatest matching of movements (lists of visits) and plan lines, one movement at a time."""
    holders = {visit: [] for visit in room}

    def place(movement, seen):
        for visit in wanted[movement]:
            if visit in room and visit not in seen:
                seen.add(visit)
                if len(holders[visit]) < room[visit]:
                    holders[visit].append(movement)
                    return True
                for i, other in enumerate(holders[visit]):
                    if place(other, seen):
                        holders[visit][i] = movement
                        return True
        return False

    return sum(place(movement, set()) for movement in range(len(wanted)))


def test_most_planned_equals_brute_force():
    rnd = random.Random(3)
    for _ in range(300):
        room = {visit: rnd.randint(1, 4) for visit in range(rnd.randint(1, 6))}
        edges = {kind: rnd.sample(sorted(room), rnd.randint(1, len(room))) for kind in range(rnd.randint(1, 6))}
        supply = {kind: rnd.randint(1, 5) for kind in edges}
        flow = settling.most_planned(supply, room, edges)
        assert all(count > 0 and visit in edges[kind] for (kind, visit), count in flow.items())
        assert all(sum(c for (k, _), c in flow.items() if k == kind) <= supply[kind] for kind in supply)
        assert all(sum(c for (_, v), c in flow.items() if v == visit) <= room[visit] for visit in room)
        assert sum(flow.values()) == greatest_matching([edges[k] for k in edges for _ in range(supply[k])], room)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_every_movement_goes_to_one_of_its_visits(spark, dataset):
    t = Tables(spark, os.path.join(data_root(), dataset))
    pairs = matching.match_narrow(t.workpacks, t.kept).distinct().collect()
    tiers = {}
    for p in pairs:
        tiers.setdefault(p.movement_id, {}).setdefault(p.match_tier, set()).add(p.wpno_i)
    candidates = {m: by[min(by)] for m, by in tiers.items()}
    got = jobs.settle_attribution(spark, t.tables_dir).collect()
    assert {r.movement_id: r.candidates for r in got} == {m: len(v) for m, v in candidates.items()} and len(got) == len(candidates)
    assert all(r.wpno_i in candidates[r.movement_id] for r in got)
    lines = {(r.wpno_i, r.partno): r["count"] for r in t.planned.dropna(subset=["wpno_i", "partno"]).groupBy("wpno_i", "partno").count().collect()}
    used, parts = {}, {}
    for r in got:
        parts.setdefault(r.partno, []).append(sorted(candidates[r.movement_id]))
        if r.planned:
            used[r.wpno_i, r.partno] = used.get((r.wpno_i, r.partno), 0) + 1
    assert all(count <= lines[key] for key, count in used.items())
    best = sum(greatest_matching(wanted, {v: n for (v, p), n in lines.items() if p == part}) for part, wanted in parts.items())
    assert sum(used.values()) == best


def test_settled_totals_count_each_movement_once(spark):
    settled = spark.createDataFrame([(1, 7, fixture.D(5), True), (2, 7, None, False), (3, 8, fixture.D(4), False)],
                                    "movement_id long, wpno_i long, average_price decimal(18,2), planned boolean")
    assert {tuple(r) for r in settling.settled_totals(settled).collect()} == {(7, 2, 1, 5), (8, 1, 0, 4)}


def test_confidence_is_as_often_right_as_it_says(spark):
    folder = os.path.join(data_root(), "sf0.01")
    got = jobs.score_time_matches(spark, folder).toPandas()
    booked = got.dropna(subset="booked_wpno_i")
    right = booked.booked_wpno_i == booked.best_wpno_i
    assert len(booked) > 1000 and abs(right.mean() - booked.confidence.mean()) < 0.05
    assert right.mean() > (1 / booked.candidates).mean() and got.confidence.between(0, 1).all()
    sure = booked.confidence > 0.9
    assert right[sure].mean() > 0.9 > right[~sure].mean()
    t = Tables(spark, folder)
    open_visits = (t.kept.dropDuplicates(["movement_id"]).alias("k").join(t.workpacks.alias("w"), (F.col("k.station") == F.col("w.station"))
                   & F.col("del_date").between(F.col("start_date"), F.col("end_date"))).groupBy("movement_id").count())
    assert {r.movement_id: r["count"] for r in open_visits.collect()} == dict(zip(got.movement_id, got.candidates))


def test_scores_without_booked_or_any_movements(spark, tmp_path):
    t = Tables(spark, fixture.write(spark, str(tmp_path)))
    from hangarflow.operators.confidence import score_time_matches

    unbooked = t.kept.filter("wpno_i is null")
    got = {r.movement_id: r for r in score_time_matches(t.workpacks, unbooked, t.planned).collect()}
    assert got[6].candidates == 4 and got[6].confidence == pytest.approx(0.2, abs=0.02)
    assert score_time_matches(t.workpacks, t.kept.limit(0), t.planned).count() == 0


def test_registrations_found_despite_typing(spark):
    readings = [("PH-BXA",)] * 3 + [("phbxa",), ("PH-BXB",), ("D-AIMN",), ("--",), ("N1",)]
    util = spark.createDataFrame(readings, "ac_registr string")
    visits = spark.createDataFrame([(x,) for x in ["ph bxa", "ph bxa", "DAIM", "DIAMN", "DAIMNX", "DAXMN", "MDAIN", "PHBX", "PHBXC", "N2", "", None]],
                                   "ac_registr string")
    moved = spark.createDataFrame([("PH-BXA", "dock 3 ph-bxa"), (None, "phbxa phbxb"), (None, "hangar DAIMNN."), (None, " ")], "ac_registr string, receiver string")
    got = {(r.source, r.text): (r.lines, r.how, r.aircraft) for r in registrations.resolve_aircraft(util, visits, visits.limit(0), moved).collect()}
    assert got == {
        ("workpacks", "ph bxa"): (2, "same", "PH-BXA"), ("workpacks", "DAIM"): (1, "unknown", None),
        ("workpacks", "DIAMN"): (1, "typo", "D-AIMN"), ("workpacks", "DAIMNX"): (1, "typo", "D-AIMN"),
        ("workpacks", "DAXMN"): (1, "typo", "D-AIMN"), ("workpacks", "MDAIN"): (1, "unknown", None),
        ("workpacks", "PHBX"): (1, "unknown", None), ("workpacks", "PHBXC"): (1, "ambiguous", None),
        ("workpacks", "N2"): (1, "unknown", None), ("workpacks", ""): (1, "unknown", None),
        ("consumption", "PH-BXA"): (1, "same", "PH-BXA"), ("receiver", "dock 3 ph-bxa"): (1, "same", "PH-BXA"),
        ("receiver", "phbxa phbxb"): (1, "ambiguous", None), ("receiver", "hangar DAIMNN."): (1, "typo", "D-AIMN"),
        ("receiver", " "): (1, "unknown", None)}


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_refreshed_master_equals_a_rebuild(spark, dataset):
    t = Tables(spark, os.path.join(data_root(), dataset))
    at_once = jobs.refresh_master_view(spark, t.tables_dir).collect()
    store = new_output_dir(spark, "refresh-test")
    refresh.create_store(t.workpacks, t.utilization, t.planned, store)
    changes = []
    for until in ("2021-02", "2021-02", "2022-07", None):
        changes.append(refresh.apply_months(t.workpacks, t.kept, store, until).collect())
        posted = t.kept.filter(F.date_format("posted_at", "yyyy-MM") <= (until or "9999"))
        rebuilt = Tables(spark, t.tables_dir)
        rebuilt.__dict__["kept"] = posted
        stored = refresh.stored_master(spark, store)
        assert stored.exceptAll(rebuilt.master).isEmpty() and rebuilt.master.exceptAll(stored).isEmpty()
    assert changes[1] == []
    assert sorted(map(str, sum(changes, []))) == sorted(map(str, at_once))


def test_late_booking_changes_a_visit_downwards(spark):
    visit = [r for r in fixture.WORKPACKS if r[0] == 5]
    line = lambda number, key, posted: (number, key, "P1", fixture.D("-1"), fixture.D("10"), fixture.d("2021-10-10"), "MADM", "AA", None, None, None, fixture.d(posted))
    rows = [line(1, None, "2021-10-11"), line(2, None, "2021-10-11"), line(3, 5, "2021-12-01")]
    workpacks, utilization, planned = (fixture.frames(spark)[n] for n in ("workpacks", "utilization", "planned_material"))
    from hangarflow.sources.tables import kept_lines, typed_workpacks

    workpacks = typed_workpacks(workpacks.filter(F.col("wpno_i") == visit[0][0]))
    store = new_output_dir(spark, "refresh-test")
    refresh.create_store(workpacks, utilization, planned, store)
    log = refresh.apply_months(workpacks, kept_lines(spark.createDataFrame(rows, schemas.CONSUMPTION)), store)
    assert [tuple(r) for r in log.orderBy("month").collect()] == [
        ("2021-10", 5, None, 3, None, 2, None, 20), ("2021-12", 5, 3, 0, 2, 1, 20, 10)]
