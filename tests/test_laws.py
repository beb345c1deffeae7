"""Identities the reports must satisfy on real-sized tables."""

import os

import pytest
from pyspark.sql import functions as F

from hangarflow.operators import overview, reconcile
from hangarflow.sources.tables import Tables
from tests.conftest import data_root


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def t(spark, request):
    return Tables(spark, os.path.join(data_root(), request.param))


def test_categories_add_up_to_totals(t):
    bad = t.master.filter(
        F.col("consumed_parts_count").isNotNull()
        & ((F.col("consumable_parts_count") + F.col("rotable_parts_count") != F.col("consumed_parts_count"))
           | (F.col("consumable_cost") + F.col("rotable_cost") != F.col("consumed_cost"))))
    assert bad.count() == 0


def test_over_minus_under_is_net(t):
    rows = reconcile.cost_impact(t.recon).collect()
    assert rows and all(r.total_over - r.total_under == r.net_variance for r in rows)


def test_part_categories_add_up(t):
    rows = reconcile.part_category_counts(t.recon).collect()
    assert all(r.both_parts + r.planned_only_parts + r.used_only_parts == r.total_parts for r in rows)


def test_hierarchy_categories_sum_their_parts(t):
    h = reconcile.cost_hierarchy(t.recon)
    parts = (h.filter((F.col("view") == "top20") & (F.col("level") == "part"))
             .groupBy("wpno_i", "category").agg(F.sum("consumed_cost").alias("s")))
    cats = h.filter((F.col("view") == "top20") & (F.col("level") == "category"))
    joined = cats.join(parts, ["wpno_i", "category"], "full")
    assert joined.filter(~F.col("s").eqNullSafe(F.col("consumed_cost"))).count() == 0


def test_availability_never_exceeds_checks(t):
    kpis = overview.overview_kpis(t.master).first()
    for r in overview.data_availability(t.master).collect():
        assert 0 <= r.available <= kpis.checks


def test_reconciled_costs_match_line_totals(t):
    # each reconciled part carries the issued cost of its check's keyed lines of that part
    eligible = reconcile.eligible_checks(t.workpacks, t.planned, t.kept)
    lines = (t.kept.filter((F.col("qty") < 0) & F.col("partno").isNotNull())
             .join(eligible, "wpno_i", "left_semi")
             .groupBy("wpno_i", "partno").agg(F.coalesce(F.sum("average_price"), F.lit(0)).alias("s")))
    joined = t.recon.join(lines, ["wpno_i", "partno"], "left")
    bad = joined.filter(F.coalesce(F.col("s"), F.lit(0)) != F.col("consumed_cost"))
    assert t.recon.count() > 0 and bad.count() == 0


def test_build_reports_writes_each_report_once(spark, tmp_path):
    from hangarflow.plans import jobs

    folder = os.path.join(data_root(), "sf0.01")
    out = str(tmp_path / "reports")
    written = {r.table_name: r for r in jobs.build_reports(
        spark, folder, out, ["station_performance", "cost_impact", "parts_table"]).collect()}
    assert set(written) == {"master_view", "reconcile_parts", "station_performance", "cost_impact",
                            "parts_table"}
    direct = jobs.station_performance(spark, folder)
    stored = spark.read.parquet(written["station_performance"].path)
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, direct.collect()))
    assert written["parts_table"].rows == jobs.reconcile_parts(spark, folder).count()


def test_line_list_ranks_are_one_to_n_on_the_larger_tables(spark):
    from hangarflow.plans import jobs

    folder = os.path.join(data_root(), "sf0.1")
    for df in (jobs.planned_material_list(spark, folder), jobs.parts_table(spark, folder)):
        per_check = df.groupBy("wpno_i").agg(F.count(F.lit(1)).alias("n"),
                                             F.countDistinct("rank").alias("d"),
                                             F.min("rank").alias("lo"), F.max("rank").alias("hi"))
        bad = per_check.filter((F.col("d") != F.col("n")) | (F.col("lo") != 1) | (F.col("hi") != F.col("n")))
        assert per_check.count() > 0 and bad.count() == 0
