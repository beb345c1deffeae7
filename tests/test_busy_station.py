"""Many visits open at once at one station: results are those of all pairs, without listing them."""

import random
from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from hangarflow import schemas
from hangarflow.operators import matching
from hangarflow.operators.confidence import NONE, candidate_visits
from hangarflow.sources.tables import Tables
from tests.compare import assert_matches_sql, duck


@pytest.fixture(scope="module")
def busy(spark, tmp_path_factory):
    """Made-up rows: 300 visits and 900 movements of one station within three weeks."""
    rnd, base, folder = random.Random(3), datetime(2022, 3, 1), str(tmp_path_factory.mktemp("busy"))
    aircraft = ["QA-AAAA", "QB-BBBB", "qb-bbbb", "QCCCCC", "", None]
    moment = lambda: base + timedelta(days=rnd.randint(0, 20), hours=rnd.choice([0, 0, 9, 17]))
    visits = []
    for key in range(300):
        start, end = sorted([moment(), moment()])
        visits.append((key, f"V{key}", rnd.choice(aircraft), "T", "S", start, end, 1, 0, 0, None, None))
    number = lambda: rnd.choice([None, Decimal(rnd.randint(-9, 9))])
    receivers = [None, "", "Dock qb-BBBB / 2", "QA-AAAA and QCCCCC", "STORE 7"]
    lines = [(n, rnd.choice([None, None, None, rnd.randint(0, 40)]), rnd.choice(["P1", "P2", "P3", None]), number(), number(), moment(), "S",
              rnd.choice(["AA", "YE"]), rnd.choice(aircraft), rnd.choice(receivers), None, base) for n in range(900)]
    plans = [(n, rnd.randint(0, 299), rnd.choice(["P1", "P1", "P2", None]), None, None, None, None, None, None, None) for n in range(400)]
    for name, rows, schema in (("workpacks", visits, schemas.WORKPACKS), ("consumption", lines, schemas.CONSUMPTION), ("planned_material", plans, schemas.PLANNED_MATERIAL)):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return Tables(spark, folder)


def test_totals_of_overlapping_visits_pair_no_lines(busy, capsys):
    got = matching.matched_consumption(busy.workpacks, busy.kept)
    assert_matches_sql(got, duck(busy.tables_dir), matching.MATCHED_CONSUMPTION_SQL)
    got.explain()
    assert not [line for line in capsys.readouterr().out.splitlines() if "Join" in line and "end_date" in line]


def test_candidates_are_kept_by_pattern(busy):
    visits = busy.workpacks.select("wpno_i", "ac_registr", "start_date", "end_date").collect()
    plans = {(p.wpno_i, p.partno) for p in busy.planned.collect() if p.partno}
    clean = lambda text: None if text is None else "".join(c for c in text if c.isalnum()).upper()
    want = {}
    for line in busy.kept.collect():
        ours, receiver, found, right = clean(line.ac_registr), clean(line.receiver), {}, NONE
        for key, registration, start, end in visits:
            if start <= line.del_date <= end:
                theirs = clean(registration)
                pattern = ((6 * (1 + (ours == theirs)) if ours and theirs else 0) + (2 * (1 + (theirs in receiver)) if theirs and receiver is not None else 0)
                           + ((key, line.partno) in plans))
                found.setdefault(pattern, []).append(key)
                right = pattern if key == line.wpno_i else right
        if found:
            want[line.movement_id] = (right, {(p, len(keys), min(keys)) for p, keys in found.items()})
    got = {r.movement_id: (r.right, set(map(tuple, r.visits))) for r in candidate_visits(busy.workpacks, busy.kept, busy.planned).collect()}
    assert got == want and max(sum(n for _, n, _ in found) for _, found in got.values()) > 100
