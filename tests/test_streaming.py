"""Streams end equal to the batch results, across a stop and restart."""

import glob
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from hangarflow.operators.matching import matched_consumption
from hangarflow.sources.tables import Tables
from hangarflow.streaming import consumption as stream
from tests.conftest import data_root


def _stage(spark, df, folder, name):
    """Write ``df`` as one Parquet file named ``name`` in ``folder``."""
    scratch = tempfile.mkdtemp(prefix="stage-")
    df.coalesce(1).write.parquet(f"{scratch}/out")
    part = glob.glob(f"{scratch}/out/part-*.parquet")[0]
    shutil.move(part, os.path.join(folder, name))


@pytest.fixture(scope="module")
def arrivals(spark):
    """Movements split into five files: unkeyed lines first, keyed lines late."""
    t = Tables(spark, os.path.join(data_root(), "odd"))
    rows = t.consumption.withColumn("_b", F.pmod(F.xxhash64("movement_id"), F.lit(3)))
    unkeyed = rows.filter(F.col("wpno_i").isNull())
    keyed = rows.filter(F.col("wpno_i").isNotNull())
    parts = [unkeyed.filter(F.col("_b") == i).drop("_b") for i in range(3)]
    parts += [keyed.filter(F.col("_b") != 2).drop("_b"), keyed.filter(F.col("_b") == 2).drop("_b")]
    return t, parts


def test_workpack_totals_equal_batch_after_restart(spark, arrivals):
    t, parts = arrivals
    source, out = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="out-")
    for i, p in enumerate(parts[:3]):
        _stage(spark, p, source, f"m{i}.parquet")
    movements = stream.read_movements(spark, source, "*.parquet", max_files_per_trigger=1)
    stream.start_workpack_consumption(movements, t.workpacks, out).awaitTermination()
    early = stream.workpack_totals(spark, out)
    assert early.filter(F.col("match_tier") == 0).count() == 0
    assert stream.compact_workpack_totals(spark, out) is not None
    assert sorted(map(tuple, stream.workpack_totals(spark, out).collect()), key=str) == \
        sorted(map(tuple, early.collect()), key=str)
    for i, p in enumerate(parts[3:], start=3):
        _stage(spark, p, source, f"m{i}.parquet")
    movements = stream.read_movements(spark, source, "*.parquet", max_files_per_trigger=1)
    stream.start_workpack_consumption(movements, t.workpacks, out).awaitTermination()
    got = sorted(map(tuple, stream.workpack_totals(spark, out).collect()), key=str)
    want = sorted(map(tuple, matched_consumption(t.workpacks, t.kept).collect()), key=str)
    assert got == want


def test_kept_and_quarantine_exactly_once_after_restart(spark, arrivals):
    t, parts = arrivals
    source, out = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="out-")
    for i, p in enumerate(parts[:2]):
        _stage(spark, p, source, f"m{i}.parquet")
    for q in stream.start_kept_consumption(stream.read_movements(spark, source, "*.parquet", 1), out):
        q.awaitTermination()
    for i, p in enumerate(parts[2:], start=2):
        _stage(spark, p, source, f"m{i}.parquet")
    for q in stream.start_kept_consumption(stream.read_movements(spark, source, "*.parquet", 1), out):
        q.awaitTermination()
    kept = spark.read.parquet(f"{out}/kept")
    quarantine = spark.read.parquet(f"{out}/quarantine")
    assert kept.count() == t.kept.count()
    assert kept.count() + quarantine.count() == t.consumption.count()
    assert sorted(map(tuple, kept.drop("material_category").collect()), key=str) == \
        sorted(map(tuple, t.kept.drop("material_category").collect()), key=str)
    summary = {r.vm: r for r in stream.kept_consumption_summary(spark, out).collect()}
    assert summary["AA"].kept and summary["AA"].material_category == "consumable"
    assert None in summary and not summary[None].kept


@pytest.mark.parametrize("layout", ["file", "folder"])
def test_stream_jobs_read_the_whole_table_and_only_it(spark, layout):
    from hangarflow.plans import jobs, streams

    source, folder = os.path.join(data_root(), "sf0.001"), tempfile.mkdtemp(prefix="tables-")
    for table in ("workpacks", "consumption"):
        rows = spark.read.parquet(f"{source}/{table}.parquet")
        if layout == "folder":
            rows.repartition(3).write.parquet(f"{folder}/{table}.parquet")
            rows.write.parquet(f"{folder}/{table}_old.parquet")
        else:
            _stage(spark, rows, folder, f"{table}.parquet")
            _stage(spark, rows, folder, f"{table}_old.parquet")
    plain = lambda df: sorted(map(tuple, df.collect()), key=str)
    assert plain(streams.stream_workpack_consumption(spark, folder)) == plain(jobs.matched_consumption(spark, folder)) != []
    rows = streams.stream_kept_consumption(spark, folder).agg(F.sum("rows")).first()[0]
    assert rows == spark.read.parquet(f"{folder}/consumption.parquet").count()


def test_half_written_batches_and_snapshots_are_not_read(spark, arrivals):
    t, parts = arrivals
    source, out = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="out-")
    _stage(spark, parts[0], source, "m0.parquet")
    stream.start_workpack_consumption(stream.read_movements(spark, source), t.workpacks, out).awaitTermination()
    before = sorted(map(tuple, stream.workpack_totals(spark, out).collect()), key=str)
    # part of a later batch and of a snapshot, as a stopped job leaves them
    part = stream.current_partials(spark, out).limit(1)
    part.drop("batch_id").withColumn("n", F.lit(99).cast("long")).write.parquet(f"{out}/changes/batch_id=50")
    part.write.parquet(f"{out}/snapshots/upto=50")
    assert stream.compact_workpack_totals(spark, out) < 50
    assert sorted(map(tuple, stream.workpack_totals(spark, out).collect()), key=str) == before


def test_overrun_alerts_after_restart_and_late_lines(spark):
    """Movements made up for the test: visit 1 has a plan of two parts, visit 2 has none."""
    import datetime

    from hangarflow import schemas
    from hangarflow.streaming import alerts

    day = lambda d, hour=0: datetime.datetime(2024, 1, d, hour)
    visits = spark.createDataFrame([(1, day(5), 2), (3, None, 1)], "wpno_i bigint, end_date timestamp_ntz, planned_parts_count bigint")

    def lines(*rows):
        made = spark.createDataFrame([(i, v, vm, at) for i, (v, vm, at) in enumerate(rows)], "movement_id bigint, wpno_i bigint, vm string, posted_at timestamp_ntz")
        return made.select(*[(F.col(f.name) if f.name in made.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in schemas.CONSUMPTION])

    source, out = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="out-")
    run = lambda: alerts.start_overrun_alerts(stream.read_movements(spark, source), visits, out, snapshot_every=2).awaitTermination()
    got = lambda: sorted(tuple(r) for r in alerts.current_alerts(spark, out).collect())
    _stage(spark, lines((1, "AA", day(6)), (1, "AA", day(7)), (1, "AA", day(8)), (2, "AA", day(1)), (1, "XX", day(1))), source, "m0.parquet")
    run()
    assert got() == [(1, 0, 2, day(8), 3, False)]
    # two late lines at one time, then enough for the next level; visit 3 has no end
    _stage(spark, lines((1, "AA", day(2)), (1, "AA", day(2)), (1, "YA", day(2, 1)), (1, "AA", day(9)), (3, "AA", day(1)), (3, "AA", day(1))), source, "m1.parquet")
    run()
    run()
    assert got() == [(1, 0, 2, day(2, 1), 3, True), (1, 200, 2, day(9), 7, False), (3, 0, 1, day(1), 2, None)]
    # the two batches are in a snapshot; a third one counts on from there
    assert stream.newest_rows(spark, out, ["wpno_i", "posted_at"]).count() == 7
    assert os.listdir(f"{out}/snapshots") == ["upto=1"]
    _stage(spark, lines((3, "AA", day(3)), (3, "AA", day(3)), (1, "AA", day(1))), source, "m2.parquet")
    run()
    assert got() == [(1, 0, 2, day(2), 3, True), (1, 200, 2, day(8), 7, False), (3, 0, 1, day(1), 2, None), (3, 200, 1, day(3), 4, None)]
