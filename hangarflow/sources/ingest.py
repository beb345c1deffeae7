"""Classify uploaded files by their header, validate them and pick current ones.

An upload manifest has one row per file: its id, name, upload time, header
(column names in file order, empty when unreadable), row count and read error.
Classification, validation and the choice of the current file per role are
column expressions and one grouped aggregate over that manifest, so any
number of uploads is handled in one job.  :func:`manifest_from_files` builds
a manifest from files Spark can read (Parquet, CSV, JSON, ORC).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Required columns of each role, in the order they are reported missing.
REQUIRED = {
    "workpacks": ["wpno_i", "wpno", "ac_registr", "ac_typ", "station", "start_date", "end_date",
                  "is_c_check"],
    "utilization": ["ac_registr", "date", "tah", "tac"],
    "consumption": ["partno", "qty", "average_price", "del_date", "station", "vm"],
    "planned": ["wpno_i", "partno", "qty", "average_price"],
}

#: Display names of the roles.
ROLE_NAMES = {"workpacks": "Maintenance Workpacks", "utilization": "Aircraft Utilization",
              "consumption": "Material Consumption", "planned": "Planned Material"}

#: Table each role loads into.
ROLE_TABLES = {"workpacks": "workpacks", "utilization": "utilization",
               "consumption": "consumption", "planned": "planned_material"}


def detect_role(columns: Column) -> Column:
    """First rule that holds on the exact, case-sensitive column names."""
    def has(name: str) -> Column:
        return F.array_contains(columns, name)

    return (F.when(has("is_c_check") & has("wpno"), F.lit("workpacks"))
            .when(has("tah") & has("tac"), F.lit("utilization"))
            .when(has("vm") & has("del_date"), F.lit("consumption"))
            .when(has("partno") & has("wpno_i") & ~has("vm"), F.lit("planned")))


def missing_columns(role: Column, columns: Column) -> Column:
    """Required columns of the role absent from the header, in declared order."""
    expr = F.array().cast("array<string>")
    for name, required in reversed(list(REQUIRED.items())):
        missing = F.filter(F.array(*[F.lit(c) for c in required]),
                           lambda c: ~F.array_contains(columns, c))
        expr = F.when(role == name, missing).otherwise(expr)
    return F.coalesce(expr, F.array().cast("array<string>"))


def _role_name(role: Column) -> Column:
    expr = F.lit(None).cast("string")
    for key, name in ROLE_NAMES.items():
        expr = F.when(role == key, F.lit(name)).otherwise(expr)
    return expr


def ingest_uploads(manifest: DataFrame) -> DataFrame:
    """One status row per upload and whether it is the current file of its role."""
    cols = F.col("column_names")
    classified = (manifest
                  .withColumn("role", detect_role(cols))
                  .withColumn("missing_columns", missing_columns(F.col("role"), cols)))
    read_ok = F.col("read_error").isNull()
    ok = read_ok & F.col("role").isNotNull() & (F.size("missing_columns") == 0)
    name = _role_name(F.col("role"))
    message = (F.when(~read_ok, F.concat(F.lit("Error loading: "), F.col("read_error")))
               .when(F.col("role").isNull(), F.lit("Could not detect file type based on columns"))
               .when(F.size("missing_columns") > 0,
                     F.concat(F.lit("Missing columns for "), name, F.lit(": "),
                              F.array_join("missing_columns", ", ")))
               .otherwise(F.concat(F.lit("Recognized as: "), name, F.lit(" ("),
                                   F.coalesce(F.col("row_count").cast("string"), F.lit("0")),
                                   F.lit(" rows)"))))
    report = classified.select("upload_id", "file_name", "uploaded_at", "role", "missing_columns",
                               F.when(ok, F.lit("success")).otherwise(F.lit("error")).alias("status"),
                               message.alias("message"))
    current = (report.filter(F.col("status") == "success")
               .groupBy("role")
               .agg(F.max_by("upload_id", F.struct("uploaded_at", "upload_id")).alias("_current")))
    return (report.join(current, "role", "left")
            .select("upload_id", "file_name", "role", "missing_columns", "status", "message",
                    F.coalesce(F.col("upload_id") == F.col("_current"), F.lit(False))
                    .alias("is_current")))


def manifest_from_files(spark: SparkSession, files: list[tuple[str, str]]) -> DataFrame:
    """Build an upload manifest from ``(path, format)`` pairs, in upload order.

    Each file's header is read from its schema; a file that cannot be read gets
    an empty header and its error text.  Only file metadata and one count per
    readable file are taken; rows stay in the files.
    """
    import datetime

    rows = []
    now = datetime.datetime.now(datetime.UTC).replace(tzinfo=None)
    for upload_id, (path, fmt) in enumerate(files):
        try:
            reader = spark.read.format(fmt)
            if fmt == "csv":
                reader = reader.option("header", "true")
            df = reader.load(path)
            rows.append((upload_id, path, now + datetime.timedelta(microseconds=upload_id),
                         list(df.columns), df.count(), None))
        except Exception as exc:  # any reader failure is reported, not raised
            rows.append((upload_id, path, now + datetime.timedelta(microseconds=upload_id),
                         [], None, str(exc) or type(exc).__name__))
    return spark.createDataFrame(
        rows, "upload_id bigint, file_name string, uploaded_at timestamp_ntz, "
              "column_names array<string>, row_count bigint, read_error string")


def current_files(report: DataFrame) -> DataFrame:
    """The current file of each role and the table it loads into."""
    tables = F.create_map(*[x for k, v in ROLE_TABLES.items() for x in (F.lit(k), F.lit(v))])
    return (report.filter(F.col("is_current"))
            .select("role", tables[F.col("role")].alias("table_name"), "upload_id", "file_name"))


def stored_tables(spark: SparkSession, catalogue: str) -> DataFrame:
    """The upload that each stored table was last replaced by, one row per role."""
    entry = F.struct("uploaded_at", "upload_id", "table_name", "file_name")
    return (spark.read.schema("role string, table_name string, upload_id bigint, file_name string, uploaded_at timestamp_ntz")
            .parquet(catalogue).groupBy("role").agg(F.max(entry).alias("entry"))
            .select("role", "entry.table_name", "entry.upload_id", "entry.file_name", "entry.uploaded_at"))


def store_current(report: DataFrame, uploads: DataFrame, catalogue: str) -> None:
    """Let the current valid upload of each role replace that role's stored table.

    The catalogue keeps every replacement; the latest upload of a role counts, so an
    older or invalid upload that comes in later changes nothing.
    """
    (current_files(report).join(uploads.select("upload_id", "uploaded_at"), "upload_id")
     .select("role", "table_name", "upload_id", "file_name", "uploaded_at").write.mode("append").parquet(catalogue))


def _sql():
    cases = []
    for role, required in REQUIRED.items():
        items = ", ".join(f"'{c}'" for c in required)
        cases.append(f"WHEN role = '{role}' THEN list_filter([{items}], lambda x: NOT list_contains(column_names, x))")
    names = " ".join(f"WHEN role = '{k}' THEN '{v}'" for k, v in ROLE_NAMES.items())
    return f"""
WITH r AS (
  SELECT *, CASE WHEN list_contains(column_names, 'is_c_check') AND list_contains(column_names, 'wpno')
                 THEN 'workpacks'
                 WHEN list_contains(column_names, 'tah') AND list_contains(column_names, 'tac')
                 THEN 'utilization'
                 WHEN list_contains(column_names, 'vm') AND list_contains(column_names, 'del_date')
                 THEN 'consumption'
                 WHEN list_contains(column_names, 'partno') AND list_contains(column_names, 'wpno_i')
                      AND NOT list_contains(column_names, 'vm') THEN 'planned' END AS role
  FROM upload_manifest),
m AS (SELECT *, coalesce(CASE {' '.join(cases)} END, []::VARCHAR[]) AS missing_columns,
             CASE {names} END AS role_name FROM r),
s AS (SELECT *, CASE WHEN read_error IS NULL AND role IS NOT NULL AND len(missing_columns) = 0
                     THEN 'success' ELSE 'error' END AS status FROM m),
cur AS (SELECT role, arg_max(upload_id, (uploaded_at, upload_id)) AS cur FROM s
        WHERE status = 'success' GROUP BY role)
SELECT upload_id, file_name, s.role, missing_columns, status,
       CASE WHEN read_error IS NOT NULL THEN 'Error loading: ' || read_error
            WHEN s.role IS NULL THEN 'Could not detect file type based on columns'
            WHEN len(missing_columns) > 0
            THEN 'Missing columns for ' || role_name || ': ' || array_to_string(missing_columns, ', ')
            ELSE 'Recognized as: ' || role_name || ' (' || coalesce(row_count::VARCHAR, '0') || ' rows)'
       END AS message,
       coalesce(upload_id = cur.cur, false) AS is_current
FROM s LEFT JOIN cur ON cur.role = s.role"""


#: Equivalent SQL (DuckDB) of the upload classification.
INGEST_UPLOADS_SQL = _sql()
