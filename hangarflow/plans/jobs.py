"""Jobs over a folder of input tables.

Each function takes a session and the folder that holds the input tables
(``workpacks``, ``utilization``, ``consumption``, ``planned_material``,
``forecast_requests``, ``upload_manifest``; Parquet by default) and returns a
DataFrame.  Jobs that persist a result write it under the shared folder of the
session (see :mod:`hangarflow.session`) and return the written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hangarflow.operators import (aggregates, aircraft, asof, audit, confidence, corrections, cube, due, kits, material_lists,
                                  matching, overview, quality, reconcile, refresh, registrations, settling, shifts, stays, trends)
from hangarflow.session import new_output_dir
from hangarflow.sources import summaries
from hangarflow.sources.tables import Tables, issued_lines as _issued

ALL = "All"


def _t(spark: SparkSession, tables_dir: str) -> Tables:
    return Tables(spark, tables_dir)


# ---------------------------------------------------------------- loading

def load_workpacks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed visits with their duration in fractional days."""
    return _t(spark, tables_dir).workpacks


def load_consumption(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept stock movements of the six voucher modes, with material category."""
    return _t(spark, tables_dir).kept


def load_utilization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed aircraft readings; unparseable dates become null, rows are kept."""
    return _t(spark, tables_dir).utilization


def load_planned_material(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed planned lines, absent optional columns defaulted, nulls kept."""
    return _t(spark, tables_dir).planned


def load_typed_tables(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the four typed inputs and report rows read, written and dropped."""
    t = _t(spark, tables_dir)
    out = out_dir or new_output_dir(spark, "typed_tables")
    typed = {"workpacks": t.workpacks, "utilization": t.utilization, "consumption": t.kept,
             "planned_material": t.planned}
    rows = []
    for name, df in typed.items():
        df.write.mode("errorifexists").parquet(f"{out}/{name}")
        read = t.raw(name).count()
        written = spark.read.parquet(f"{out}/{name}").count()
        rows.append((name, read, written, read - written))
    return spark.createDataFrame(
        rows, "table_name string, rows_read bigint, rows_written bigint, rows_dropped bigint")


def next_check_due(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each aircraft's next C-check is due, and the chance that it starts within a year."""
    return due.next_check_due(_t(spark, tables_dir).workpacks)


def find_trend_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When accuracy, cost and parts of C-checks shifted to a new level."""
    return shifts.find_trend_shifts(_t(spark, tables_dir).master)


def report_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """C-check figures for every mix of aircraft type, check type, station and year."""
    return cube.report_cube(_t(spark, tables_dir).master)


def find_part_kits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sets of parts that C-checks of an aircraft type need together."""
    t = _t(spark, tables_dir)
    return kits.find_part_kits(aircraft.issued_lines_by_type(t.workpacks, t.kept))


def plan_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What plans of each aircraft type overstate or miss, and the quantity to plan instead."""
    t = _t(spark, tables_dir)
    return corrections.plan_corrections(t.workpacks, t.recon_saved)


def forecast_part_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each part every station will need for the C-checks of the next 90 and 365 days."""
    t = _t(spark, tables_dir)
    return corrections.forecast_part_demand(t.workpacks, t.recon_saved)


def reconcile_hangar_stays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plan and consumption of visits that are one hangar stay, shared movements counted once."""
    t = _t(spark, tables_dir)
    return stays.reconcile_hangar_stays(t.workpacks, t.kept, t.planned)


def check_data_quality(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Count rows that break rules and write them to a quarantine table for each input."""
    t = _t(spark, tables_dir)
    tables = {"workpacks": t.workpacks.drop("duration_days"), "utilization": t.utilization,
              "consumption": t.consumption, "planned_material": t.planned}
    return quality.check_data_quality(spark, tables, out_dir or new_output_dir(spark, "quarantine"))


def profile_movements_by_period(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Profile the movements' columns over rolling years, from daily summaries.

    With a ``store`` the movements of ``tables_dir`` are added to those summarised there before.
    """
    store, numbers = store or new_output_dir(spark, "daily_summaries"), ("qty", "average_price")
    summaries.summarize_days(_t(spark, tables_dir).consumption, "posted_at", numbers).write.mode("append").parquet(store)
    return summaries.profile(summaries.rolling_years(spark.read.parquet(store)), numbers)


# ---------------------------------------------------------------- attribution

def utilization_asof(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aircraft hours and cycles of each visit at its start (as-of join)."""
    t = _t(spark, tables_dir)
    return asof.utilization_asof(t.workpacks, t.utilization)


def match_direct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept lines paired with the visit whose key they are booked to."""
    t = _t(spark, tables_dir)
    return matching.match_direct(t.workpacks, t.kept)


def match_interval(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unkeyed kept lines paired with unbooked visits by station and window."""
    t = _t(spark, tables_dir)
    return matching.match_interval(t.workpacks, t.kept)


def match_narrow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Interval pairs narrowed to each visit's first non-empty tier."""
    t = _t(spark, tables_dir)
    return matching.match_narrow(t.workpacks, t.kept)


def shared_movements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock movements attributed to more than one visit."""
    t = _t(spark, tables_dir)
    return matching.shared_movements(t.workpacks, t.kept)


def settle_attribution(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every movement matched by time at exactly one visit; also writes each visit's lines and cost."""
    t = _t(spark, tables_dir)
    out = out_dir or new_output_dir(spark, "settled_attribution")
    settling.settle_attribution(t.workpacks, t.kept, t.planned).write.parquet(f"{out}/movements")
    settled = spark.read.parquet(f"{out}/movements")
    settling.settled_totals(settled).write.parquet(f"{out}/visits")
    return settled.drop("average_price")


def score_time_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The likeliest visit of every movement delivered during one, and how sure that is."""
    t = _t(spark, tables_dir)
    return confidence.score_time_matches(t.workpacks, t.kept, t.planned)


def resolve_aircraft(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The known aircraft behind every written registration and receiver text."""
    t = _t(spark, tables_dir)
    return registrations.resolve_aircraft(t.utilization, t.workpacks, t.requests, t.consumption)


def refresh_master_view(spark: SparkSession, tables_dir: str, store: str | None = None, until: str | None = None) -> DataFrame:
    """Bring a stored master view up to date with the months posted since; returns what changed.

    Without a ``store`` a new one is made, so all months up to ``until`` ('yyyy-MM') are new.
    """
    t = _t(spark, tables_dir)
    if store is None:
        store = new_output_dir(spark, "master_store")
        refresh.create_store(t.workpacks, t.utilization, t.planned, store)
    return refresh.apply_months(t.workpacks, t.kept, store, until)


def audit_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What became of every kept movement, per station."""
    t = _t(spark, tables_dir)
    return audit.audit_attribution(t.workpacks, t.kept)


def analyze_planning_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """C-checks far off plan and monthly accuracy without them."""
    t = _t(spark, tables_dir)
    return audit.planning_outliers(t.master_saved, t.workpacks, t.kept)


def matched_consumption(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consumption totals of each visit from its attributed lines."""
    t = _t(spark, tables_dir)
    return matching.matched_consumption(t.workpacks, t.kept)


def consumption_by_workpack(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals of keyed kept lines per booked visit key."""
    return aggregates.consumption_by_workpack(_t(spark, tables_dir).kept)


def planned_by_workpack(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plan totals per visit key."""
    return aggregates.planned_by_workpack(_t(spark, tables_dir).planned)


def consumption_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, cost and quantity of consumables and rotables."""
    return aggregates.consumption_by_category(_t(spark, tables_dir).kept)


def voucher_mode_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept lines per voucher mode, all six listed."""
    return aggregates.voucher_mode_counts(_t(spark, tables_dir).kept)


def build_master_view(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the master table, one row per visit, and return it."""
    from hangarflow.operators.master import master_view as build

    t = _t(spark, tables_dir)
    out = out_dir or new_output_dir(spark, "master_view")
    build(t.workpacks, t.utilization, t.kept, t.planned).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def master_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The master view without writing it."""
    return _t(spark, tables_dir).master


# ---------------------------------------------------------------- overview

def filter_checks(spark, tables_dir, ac_typ=ALL, check_type=ALL, station=ALL):
    """The C-checks of the master view, optionally filtered."""
    return overview.filter_checks_report(_t(spark, tables_dir).master, ac_typ, check_type, station)


def comparable_checks(spark, tables_dir, ac_typ=ALL, check_type=ALL, station=ALL):
    """C-checks with consumption and a plan, and their share."""
    t = _t(spark, tables_dir)
    return overview.comparable_checks(t.master_saved, t.workpacks, ac_typ, check_type, station)


def check_scorecard(spark, tables_dir, ac_typ=ALL, check_type=ALL, station=ALL):
    """Scorecard per C-check: coverage, variances and colour bands."""
    t = _t(spark, tables_dir)
    return overview.check_scorecard(t.master, t.workpacks, ac_typ, check_type, station)


def plan_vs_actual_long(spark, tables_dir, ac_typ=ALL, check_type=ALL, station=ALL):
    """Planned and consumed parts and cost of comparable checks, long form."""
    return overview.plan_vs_actual_long(_t(spark, tables_dir).master, ac_typ, check_type, station)


def data_completeness(spark, tables_dir):
    """Data coverage over all visits and C-checks."""
    return overview.data_completeness(_t(spark, tables_dir).master)


def filter_domains(spark, tables_dir):
    """Sorted choices of each selection dimension."""
    t = _t(spark, tables_dir)
    return overview.filter_domains(t.master, t.recon)


def overview_kpis(spark, tables_dir, ac_typ=ALL, check_type=ALL, station=ALL):
    """Headline figures of the selected C-checks."""
    return overview.overview_kpis(_t(spark, tables_dir).master, ac_typ, check_type, station)


def check_counts(spark, tables_dir, ac_typ=ALL, check_type=ALL, station=ALL):
    """C-checks per aircraft type and check type, largest first."""
    return overview.check_counts(_t(spark, tables_dir).master, ac_typ, check_type, station)


def checks_per_month(spark, tables_dir, ac_typ=ALL, check_type=ALL, station=ALL):
    """C-checks per start month."""
    return overview.checks_per_month(_t(spark, tables_dir).master, ac_typ, check_type, station)


def station_overview(spark, tables_dir, ac_typ=ALL, check_type=ALL, station=ALL):
    """Checks, parts, cost and accuracy per station, busiest first."""
    return overview.station_overview(_t(spark, tables_dir).master, ac_typ, check_type, station)


def data_availability(spark, tables_dir, ac_typ=ALL, check_type=ALL, station=ALL):
    """Selected checks with utilization, consumption, plan and all three."""
    return overview.data_availability(_t(spark, tables_dir).master, ac_typ, check_type, station)


def material_totals(spark, tables_dir, ac_typ=ALL, check_type=ALL, station=ALL):
    """Consumed and planned totals, means and exact medians."""
    return overview.material_totals(_t(spark, tables_dir).master_saved, ac_typ, check_type, station)


def variance_summary(spark, tables_dir, ac_typ=ALL, check_type=ALL, station=ALL):
    """Mean variances and accuracy of comparable checks with directions."""
    return overview.variance_summary(_t(spark, tables_dir).master, ac_typ, check_type, station)


def accuracy_histogram(spark, tables_dir, ac_typ=ALL, check_type=ALL, station=ALL):
    """Planning accuracy in 20 equal-width bins."""
    return overview.accuracy_histogram(_t(spark, tables_dir).master, ac_typ, check_type, station)


def parts_variance_histogram(spark, tables_dir, ac_typ=ALL, check_type=ALL, station=ALL):
    """Parts variance of comparable checks in 20 bins."""
    return overview.parts_variance_histogram(_t(spark, tables_dir).master, ac_typ, check_type,
                                             station)


def check_labels(spark, tables_dir):
    """Display label of every visit."""
    return overview.check_labels(_t(spark, tables_dir).workpacks)


def check_type_categories(spark, tables_dir):
    """Check-type codes grouped into year categories."""
    return overview.check_type_categories(_t(spark, tables_dir).workpacks)


def report_labels(spark, tables_dir):
    """Compact display labels of each visit's cost, parts and accuracy."""
    return overview.report_labels(_t(spark, tables_dir).master)


# ---------------------------------------------------------------- trends

def accuracy_trend(spark, tables_dir, ac_typ=ALL):
    """Mean accuracy per month, quarter and year."""
    return trends.accuracy_trend(_t(spark, tables_dir).master, ac_typ)


def cost_trend(spark, tables_dir, ac_typ=ALL):
    """Mean consumed cost per month, quarter and year."""
    return trends.cost_trend(_t(spark, tables_dir).master, ac_typ)


def cost_trend_by_type(spark, tables_dir, ac_typ=ALL):
    """Mean consumed cost per period and aircraft type."""
    return trends.cost_trend_by_type(_t(spark, tables_dir).master, ac_typ)


def parts_trend(spark, tables_dir, ac_typ=ALL):
    """Mean, least and greatest parts count per period."""
    return trends.parts_trend(_t(spark, tables_dir).master, ac_typ)


def trend_totals(spark, tables_dir, ac_typ=ALL):
    """Accuracy, cost and parts statistics over all selected checks."""
    return trends.trend_totals(_t(spark, tables_dir).master, ac_typ)


def accuracy_direction(spark, tables_dir, ac_typ=ALL):
    """Whether accuracy improved, and the best period, per grain."""
    return trends.accuracy_direction(_t(spark, tables_dir).master, ac_typ)


def cost_change(spark, tables_dir, ac_typ=ALL):
    """Percent change of mean cost from first to last period, per grain."""
    return trends.cost_change(_t(spark, tables_dir).master, ac_typ)


def station_performance(spark, tables_dir):
    """Accuracy, cost, parts and duration per station, best first."""
    return trends.station_performance(_t(spark, tables_dir).master)


# ---------------------------------------------------------------- aircraft

def aircraft_type_summary(spark, tables_dir):
    """Checks, coverage and six means per aircraft type."""
    return aircraft.aircraft_type_summary(_t(spark, tables_dir).master)


def aircraft_type_comparison(spark, tables_dir):
    """All aircraft types side by side by check count."""
    return aircraft.aircraft_type_comparison(_t(spark, tables_dir).master)


def utilization_correlation(spark, tables_dir):
    """Correlation of hours and cycles with parts, per type."""
    return aircraft.utilization_correlation(_t(spark, tables_dir).master)


def utilization_trendline(spark, tables_dir):
    """Least-squares lines of parts on hours and cycles, per type."""
    return aircraft.utilization_trendline(_t(spark, tables_dir).master)


def latest_aircraft_state(spark, tables_dir):
    """Type, hours and cycles of each aircraft's latest check."""
    return aircraft.latest_aircraft_state(_t(spark, tables_dir).master)


def issued_lines(spark, tables_dir):
    """Kept lines that issue material."""
    return _issued(_t(spark, tables_dir).kept)


def issued_lines_by_type(spark, tables_dir):
    """Issued lines booked to C-checks, with aircraft type."""
    t = _t(spark, tables_dir)
    return aircraft.issued_lines_by_type(t.workpacks, t.kept)


def top_parts_by_type(spark, tables_dir, k=10):
    """Most frequently issued parts per aircraft type."""
    t = _t(spark, tables_dir)
    return aircraft.top_parts_by_type(t.workpacks, t.kept, k)


# ---------------------------------------------------------------- parts

def reconcile_parts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the part reconciliation of every eligible C-check and return it."""
    t = _t(spark, tables_dir)
    out = out_dir or new_output_dir(spark, "reconcile_parts")
    (reconcile.reconcile_parts(t.workpacks, t.planned, t.kept)
     .write.mode("errorifexists").parquet(out))
    return spark.read.parquet(out)


def part_category_counts(spark, tables_dir):
    """Reconciled parts per category, per check."""
    return reconcile.part_category_counts(_t(spark, tables_dir).recon)


def cost_impact(spark, tables_dir):
    """Over- and under-consumption and net variance, per check."""
    return reconcile.cost_impact(_t(spark, tables_dir).recon)


def cost_by_part_category(spark, tables_dir):
    """Planned and consumed cost per check and part category."""
    return reconcile.cost_by_part_category(_t(spark, tables_dir).recon)


def matching_parts_summary(spark, tables_dir):
    """Parts both planned and used: count, accuracy, cost."""
    return reconcile.matching_parts_summary(_t(spark, tables_dir).recon)


def part_cost_variance_histogram(spark, tables_dir):
    """Non-zero part cost variances per check in 30 bins."""
    return reconcile.part_cost_variance_histogram(_t(spark, tables_dir).recon)


def quantity_accuracy_histogram(spark, tables_dir):
    """Quantity accuracy of matching parts per check in 20 bins."""
    return reconcile.quantity_accuracy_histogram(_t(spark, tables_dir).recon)


def top_matching_parts(spark, tables_dir, k=10):
    """Costliest parts both planned and used, per check."""
    return reconcile.top_matching_parts(_t(spark, tables_dir).recon, k)


def top_cost_parts(spark, tables_dir, k=20):
    """Costliest reconciled parts, per check."""
    return reconcile.top_cost_parts(_t(spark, tables_dir).recon, k)


def top_over_consumed(spark, tables_dir, k=10):
    """Parts most over plan in cost, per check."""
    return reconcile.top_over_consumed(_t(spark, tables_dir).recon, k)


def top_under_consumed(spark, tables_dir, k=10):
    """Parts most under plan in cost, per check."""
    return reconcile.top_under_consumed(_t(spark, tables_dir).recon, k)


def cost_hierarchy(spark, tables_dir):
    """Consumed cost by category and part, per check."""
    return reconcile.cost_hierarchy(_t(spark, tables_dir).recon_saved)


def parts_table(spark, tables_dir, category="All", order="cost_variance_desc"):
    """Reconciled parts per check in a chosen order."""
    return reconcile.parts_table(_t(spark, tables_dir).recon, category, order)


def provisioning_rates(spark, tables_dir):
    """Confirmed and externally provisioned plan lines, per check."""
    t = _t(spark, tables_dir)
    return reconcile.provisioning_rates(t.workpacks, t.planned)


def confirmation_gap(spark, tables_dir):
    """Planned against confirmed quantity per check and part."""
    t = _t(spark, tables_dir)
    return reconcile.confirmation_gap(t.workpacks, t.planned)


def confirmation_gap_total(spark, tables_dir):
    """Net confirmation gap per check."""
    t = _t(spark, tables_dir)
    return reconcile.confirmation_gap_total(reconcile.confirmation_gap(t.workpacks, t.planned))


def top_confirmation_gaps(spark, tables_dir, k=10):
    """Largest positive confirmation gaps, per check."""
    t = _t(spark, tables_dir)
    return reconcile.top_confirmation_gaps(reconcile.confirmation_gap(t.workpacks, t.planned), k)


def provisioning_breakdown(spark, tables_dir):
    """Planned parts and cost per check and provisioning flag."""
    t = _t(spark, tables_dir)
    return reconcile.provisioning_breakdown(t.workpacks, t.planned)


# ---------------------------------------------------------------- line lists

def planned_material_list(spark, tables_dir):
    """Every planned line of each C-check, costliest first."""
    t = _t(spark, tables_dir)
    return material_lists.planned_material_list(t.workpacks, t.planned)


def consumed_material_list(spark, tables_dir):
    """Every issued line booked to each C-check, costliest first."""
    t = _t(spark, tables_dir)
    return material_lists.consumed_material_list(t.workpacks, t.kept)


def top_planned_lines(spark, tables_dir, k=10):
    """Costliest planned lines of each C-check."""
    t = _t(spark, tables_dir)
    return material_lists.top_planned_lines(t.workpacks, t.planned, k)


def top_consumed_lines(spark, tables_dir, k=10):
    """Costliest issued lines of each C-check."""
    t = _t(spark, tables_dir)
    return material_lists.top_consumed_lines(t.workpacks, t.kept, k)


#: Equivalent SQL (DuckDB) of the typed readings and planned lines as stored.
LOAD_UTILIZATION_SQL = "SELECT ac_registr, date, tah, tac FROM utilization"
LOAD_PLANNED_MATERIAL_SQL = """
SELECT plan_line_id, wpno_i, partno, qty, average_price, confirmed_qty, description, tool,
       mat_class, externally_provisioned
FROM planned_material
"""

#: Equivalent SQL (DuckDB) of the row counts reported by load_typed_tables.
LOAD_TYPED_TABLES_SQL = """
SELECT 'workpacks' AS table_name, count(*) AS rows_read, count(*) AS rows_written, 0 AS rows_dropped
FROM workpacks
UNION ALL SELECT 'utilization', count(*), count(*), 0 FROM utilization
UNION ALL SELECT 'consumption', count(*),
                 count(*) FILTER (WHERE vm IN ('AA', 'EA', 'AS', 'ES', 'YA', 'YE')),
                 count(*) FILTER (WHERE vm IS NULL OR vm NOT IN ('AA', 'EA', 'AS', 'ES', 'YA', 'YE'))
          FROM consumption
UNION ALL SELECT 'planned_material', count(*), count(*), 0 FROM planned_material
"""


def _report_builders(master, recon, t: Tables) -> dict:
    """Every report that needs only the master view, the reconciliation and inputs."""
    return {
        "data_completeness": lambda: overview.data_completeness(master),
        "overview_kpis": lambda: overview.overview_kpis(master),
        "check_scorecard": lambda: overview.check_scorecard(master, t.workpacks),
        "check_counts": lambda: overview.check_counts(master),
        "checks_per_month": lambda: overview.checks_per_month(master),
        "station_overview": lambda: overview.station_overview(master),
        "data_availability": lambda: overview.data_availability(master),
        "material_totals": lambda: overview.material_totals(master),
        "variance_summary": lambda: overview.variance_summary(master),
        "accuracy_histogram": lambda: overview.accuracy_histogram(master),
        "parts_variance_histogram": lambda: overview.parts_variance_histogram(master),
        "report_labels": lambda: overview.report_labels(master),
        "filter_domains": lambda: overview.filter_domains(master, recon),
        "accuracy_trend": lambda: trends.accuracy_trend(master),
        "cost_trend": lambda: trends.cost_trend(master),
        "cost_trend_by_type": lambda: trends.cost_trend_by_type(master),
        "parts_trend": lambda: trends.parts_trend(master),
        "trend_totals": lambda: trends.trend_totals(master),
        "accuracy_direction": lambda: trends.accuracy_direction(master),
        "cost_change": lambda: trends.cost_change(master),
        "station_performance": lambda: trends.station_performance(master),
        "aircraft_type_summary": lambda: aircraft.aircraft_type_summary(master),
        "aircraft_type_comparison": lambda: aircraft.aircraft_type_comparison(master),
        "utilization_correlation": lambda: aircraft.utilization_correlation(master),
        "utilization_trendline": lambda: aircraft.utilization_trendline(master),
        "latest_aircraft_state": lambda: aircraft.latest_aircraft_state(master),
        "part_category_counts": lambda: reconcile.part_category_counts(recon),
        "cost_impact": lambda: reconcile.cost_impact(recon),
        "cost_by_part_category": lambda: reconcile.cost_by_part_category(recon),
        "matching_parts_summary": lambda: reconcile.matching_parts_summary(recon),
        "part_cost_variance_histogram": lambda: reconcile.part_cost_variance_histogram(recon),
        "quantity_accuracy_histogram": lambda: reconcile.quantity_accuracy_histogram(recon),
        "top_matching_parts": lambda: reconcile.top_matching_parts(recon),
        "top_cost_parts": lambda: reconcile.top_cost_parts(recon),
        "top_over_consumed": lambda: reconcile.top_over_consumed(recon),
        "top_under_consumed": lambda: reconcile.top_under_consumed(recon),
        "cost_hierarchy": lambda: reconcile.cost_hierarchy(recon),
        "parts_table": lambda: reconcile.parts_table(recon),
    }


def build_reports(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                  names: list[str] | None = None) -> DataFrame:
    """Write the master view and reconciliation once, then every report from them.

    Returns one row per written table: its name, folder and row count.  Each
    report is its own distributed job reading the two written tables, so the
    attribution and the reconciliation run once however many reports follow.
    """
    from hangarflow.operators.master import master_view as build_master

    t = _t(spark, tables_dir)
    out = out_dir or new_output_dir(spark, "reports")
    build_master(t.workpacks, t.utilization, t.kept, t.planned).write.parquet(f"{out}/master_view")
    reconcile.reconcile_parts(t.workpacks, t.planned, t.kept).write.parquet(f"{out}/reconcile_parts")
    master = spark.read.parquet(f"{out}/master_view")
    recon = spark.read.parquet(f"{out}/reconcile_parts")
    builders = _report_builders(master, recon, t)
    chosen = names or sorted(builders)
    unknown = sorted(set(chosen) - set(builders))
    if unknown:
        raise ValueError(f"unknown reports {unknown}; expected some of {sorted(builders)}")
    for name in chosen:
        builders[name]().write.parquet(f"{out}/{name}")
    written = ["master_view", "reconcile_parts", *chosen]
    return spark.createDataFrame(
        [(name, f"{out}/{name}", spark.read.parquet(f"{out}/{name}").count()) for name in written],
        "table_name string, path string, rows bigint")
