"""Upload classification on a made-up manifest covering every rule."""

import os
from datetime import datetime

from hangarflow.sources.ingest import ingest_uploads, manifest_from_files
from tests.conftest import data_root

# made up for the test: file names, headers and errors of eight uploads
ROWS = [
    (1, "wp.xlsx", datetime(2024, 1, 1), ["wpno_i", "wpno", "ac_registr", "ac_typ", "station",
                                          "start_date", "end_date", "is_c_check"], 10, None),
    (2, "wp_new.xlsx", datetime(2024, 2, 1), ["wpno_i", "wpno", "ac_registr", "ac_typ", "station",
                                              "start_date", "end_date", "is_c_check", "extra"], 12, None),
    (3, "util.xlsx", datetime(2024, 1, 1), ["ac_registr", "tah", "tac"], 5, None),
    (4, "cons.xlsx", datetime(2024, 1, 1), ["vm", "del_date", "partno", "qty"], 7, None),
    (5, "plan.xlsx", datetime(2024, 1, 1), ["wpno_i", "partno", "qty", "average_price"], 3, None),
    (6, "PLAN.xlsx", datetime(2024, 3, 1), ["WPNO_I", "PARTNO"], 3, None),
    (7, "broken.xlsx", datetime(2024, 3, 1), [], None, "file is not a workbook"),
    (8, "wp_old.xlsx", datetime(2023, 1, 1), ["wpno_i", "wpno", "ac_registr", "ac_typ", "station",
                                              "start_date", "end_date", "is_c_check"], 9, None),
]


def test_roles_status_and_current(spark):
    manifest = spark.createDataFrame(
        ROWS, "upload_id bigint, file_name string, uploaded_at timestamp_ntz, "
              "column_names array<string>, row_count bigint, read_error string")
    got = {r.upload_id: r for r in ingest_uploads(manifest).collect()}
    assert got[1].role == "workpacks" and got[1].status == "success" and not got[1].is_current
    assert got[2].is_current and got[2].message == "Recognized as: Maintenance Workpacks (12 rows)"
    assert got[3].role == "utilization" and got[3].missing_columns == ["date"]
    assert got[3].message == "Missing columns for Aircraft Utilization: date"
    assert got[4].missing_columns == ["average_price", "station"]
    assert got[5].is_current and got[5].message == "Recognized as: Planned Material (3 rows)"
    assert got[6].role is None and got[6].message == "Could not detect file type based on columns"
    assert got[7].status == "error" and got[7].message == "Error loading: file is not a workbook"
    assert not got[8].is_current


def test_manifest_from_files(spark, tmp_path):
    good = str(tmp_path / "util.parquet")
    spark.createDataFrame([("X", datetime(2024, 1, 1), 1.0, 2.0)],
                          "ac_registr string, date timestamp_ntz, tah double, tac double") \
        .write.parquet(good)
    manifest = manifest_from_files(spark, [(good, "parquet"), (str(tmp_path / "missing.csv"), "csv")])
    report = {r.file_name: r for r in ingest_uploads(manifest).collect()}
    assert report[good].status == "success" and report[good].is_current
    assert report[str(tmp_path / "missing.csv")].message.startswith("Error loading: ")


def test_table_samples_are_rows_of_their_tables(spark):
    import json
    import os

    from hangarflow.plans.intake import INPUT_TABLES, table_samples
    from tests.conftest import data_root

    folder = os.path.join(data_root(), "odd")
    rows = table_samples(spark, folder).collect()
    per_table = {}
    for r in rows:
        per_table.setdefault(r.table_name, []).append(json.loads(r.row_json))
    assert set(per_table) == set(INPUT_TABLES)
    assert all(1 <= len(v) <= 5 for v in per_table.values())
    ids = {r.wpno_i for r in spark.read.parquet(f"{folder}/workpacks.parquet").select("wpno_i").collect()}
    assert all(row["wpno_i"] in ids for row in per_table["workpacks"])


def test_current_files_name_the_table_each_role_replaces(spark):
    from hangarflow.sources.ingest import current_files

    manifest = spark.createDataFrame(
        ROWS, "upload_id bigint, file_name string, uploaded_at timestamp_ntz, "
              "column_names array<string>, row_count bigint, read_error string")
    current = {r.role: r for r in current_files(ingest_uploads(manifest)).collect()}
    assert current["workpacks"].file_name == "wp_new.xlsx"
    assert current["planned"].table_name == "planned_material"
    assert set(current) == {"workpacks", "planned"}


def test_later_valid_uploads_replace_stored_tables(spark, tmp_path):
    from hangarflow.sources.ingest import store_current, stored_tables

    schema = ("upload_id bigint, file_name string, uploaded_at timestamp_ntz, "
              "column_names array<string>, row_count bigint, read_error string")
    catalogue = str(tmp_path / "catalogue")
    for rows in (ROWS[:1], ROWS[1:2] + ROWS[6:7], ROWS[7:]):  # newer, broken, then an older file
        uploads = spark.createDataFrame(rows, schema)
        store_current(ingest_uploads(uploads), uploads, catalogue)
    assert [(r.role, r.file_name) for r in stored_tables(spark, catalogue).collect()] == [("workpacks", "wp_new.xlsx")]


def test_jobs_read_an_uploaded_table_in_place_of_the_old_one(spark, tmp_path):
    from hangarflow.sources.ingest import store_current
    from hangarflow.sources.tables import Tables

    folder, new, catalogue = os.path.join(data_root(), "odd"), str(tmp_path / "visits.parquet"), str(tmp_path / "catalogue")
    spark.read.parquet(f"{folder}/workpacks.parquet").limit(3).write.parquet(new)
    uploads = manifest_from_files(spark, [(new, "parquet")])
    store_current(ingest_uploads(uploads), uploads, catalogue)
    old, tables = Tables(spark, folder), Tables(spark, folder, catalogue=catalogue)
    assert tables.workpacks.count() == tables.master.count() == 3 < old.workpacks.count()
    assert tables.utilization.count() == old.utilization.count()


def test_profile_counts_types_and_nulls(spark):
    from hangarflow.sources.profiling import profile_columns

    rows = spark.createDataFrame([(1, None, []), (2, "x", None), (2, "x", None)], "a bigint, b string, c array<string>")
    got = [(r.column_name, r.position, r.data_type, r.rows, r.columns, r.nulls) for r in profile_columns(rows, "t").collect()]
    assert got == [("a", 1, "bigint", 3, 3, 0), ("b", 2, "string", 3, 3, 1), ("c", 3, "array<string>", 3, 3, 2)]
