"""Read the input tables and cast them to their declared schemas."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hangarflow import schemas
from hangarflow.functions.columns import duration_days, material_category
from hangarflow.session import saved


def _typed(column: Column, source: T.DataType, target: T.DataType) -> Column:
    if source == target:
        return column
    if isinstance(source, T.StringType) and not isinstance(target, T.StringType):
        return column.try_cast(target)
    return column.cast(target)


def cast_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Cast ``df`` to the declared schema of ``table``.

    Declared columns come first, in declared order, cast where the stored type
    differs (unparseable text becomes null).  An absent optional column takes its
    default, any other absent column is null.  Undeclared columns pass through.
    """
    schema = schemas.SCHEMAS[table]
    defaults = schemas.OPTIONAL_DEFAULTS.get(table, {})
    present = {f.name: f.dataType for f in df.schema.fields}
    columns = []
    for field in schema.fields:
        if field.name in present:
            columns.append(_typed(F.col(field.name), present[field.name], field.dataType)
                           .alias(field.name))
        elif field.name in defaults:
            columns.append(F.lit(defaults[field.name]).cast(field.dataType).alias(field.name))
        else:
            columns.append(F.lit(None).cast(field.dataType).alias(field.name))
    extra = [F.col(name) for name in present if name not in schema.fieldNames()]
    return df.select(*columns, *extra)


def read_table(spark: SparkSession, path: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Read the file or folder ``path`` and cast it to the schema of ``table``."""
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true")
    return cast_to_schema(reader.load(path), table)


def typed_workpacks(workpacks: DataFrame) -> DataFrame:
    """Visits with their duration in fractional days."""
    return (cast_to_schema(workpacks, "workpacks")
            .select(*schemas.WORKPACKS.fieldNames(),
                    duration_days("start_date", "end_date").alias("duration_days")))


def kept_lines(consumption: DataFrame) -> DataFrame:
    """Stock movements of the six voucher modes, tagged consumable or rotable.

    The mode must match exactly: other case, blanks and null are dropped.
    Repeated rows stay, one output row per occurrence.
    """
    return (cast_to_schema(consumption, "consumption")
            .select(*schemas.CONSUMPTION.fieldNames())
            .filter(F.col("vm").isin(schemas.KEPT_MODES))
            .withColumn("material_category", material_category("vm")))


def issued_lines(kept: DataFrame) -> DataFrame:
    """Kept lines that issue material (qty < 0), with positive quantity."""
    return (kept.filter(F.col("qty") < 0)
            .select("movement_id", "wpno_i", "partno",
                    F.abs("qty").alias("consumed_qty"),
                    F.col("average_price").alias("consumed_cost"),
                    "del_date", "station", "ata_chapter", "material_category"))


class Tables:
    """The input tables of one dataset, read lazily and cast once.

    ``tables_dir`` holds one file or folder per table named ``<table>.<fmt>``.
    Derived inputs that many reports share (kept lines, the master view, the
    part reconciliation) are built once per instance and reused by every
    report taken from it.  With a ``catalogue`` of uploads, a table that was
    replaced by an upload is read from the uploaded file instead.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, fmt: str = "parquet", catalogue: str | None = None):
        self.spark = spark
        self.tables_dir = tables_dir
        self.fmt = fmt
        self.catalogue = catalogue

    @cached_property
    def _uploaded(self) -> dict[str, str]:
        """The uploaded file of each replaced table; there are four roles at most."""
        from hangarflow.sources.ingest import stored_tables

        found = stored_tables(self.spark, self.catalogue).collect() if self.catalogue else []
        return {r["table_name"]: r["file_name"] for r in found}

    def raw(self, table: str) -> DataFrame:
        path = self._uploaded.get(table, f"{self.tables_dir.rstrip('/')}/{table}.{self.fmt}")
        return read_table(self.spark, path, table, self.fmt)

    @cached_property
    def workpacks(self) -> DataFrame:
        return typed_workpacks(self.raw("workpacks"))

    @cached_property
    def utilization(self) -> DataFrame:
        return self.raw("utilization").select(*schemas.UTILIZATION.fieldNames())

    @cached_property
    def consumption(self) -> DataFrame:
        return self.raw("consumption").select(*schemas.CONSUMPTION.fieldNames())

    @cached_property
    def kept(self) -> DataFrame:
        return kept_lines(self.consumption)

    @cached_property
    def planned(self) -> DataFrame:
        return self.raw("planned_material").select(*schemas.PLANNED_MATERIAL.fieldNames())

    @cached_property
    def requests(self) -> DataFrame:
        return self.raw("forecast_requests").select(*schemas.FORECAST_REQUESTS.fieldNames())

    @cached_property
    def uploads(self) -> DataFrame:
        return self.raw("upload_manifest").select(*schemas.UPLOAD_MANIFEST.fieldNames())

    @cached_property
    def master(self) -> DataFrame:
        from hangarflow.operators.master import master_view

        return master_view(self.workpacks, self.utilization, self.kept, self.planned)

    @cached_property
    def master_saved(self) -> DataFrame:
        """The master view, checkpointed for jobs that read it more than once."""
        return saved(self.master)

    def write_master(self, path: str) -> DataFrame:
        """Write the master view to ``path``, from where these tables read it from then on."""
        self.master.write.mode("errorifexists").parquet(path)
        self.master = self.master_saved = self.spark.read.parquet(path)
        return self.master

    @cached_property
    def recon(self) -> DataFrame:
        from hangarflow.operators.reconcile import reconcile_parts

        return reconcile_parts(self.workpacks, self.planned, self.kept)

    @cached_property
    def recon_saved(self) -> DataFrame:
        """The part reconciliation, checkpointed for jobs that read it more than once."""
        return saved(self.recon)

    def checks(self, ac_typ: str = "All", check_type: str = "All",
               station: str = "All") -> DataFrame:
        from hangarflow.operators.master import filter_checks

        return filter_checks(self.master, ac_typ, check_type, station)


#: Equivalent SQL (DuckDB) for the kept lines, over a view named consumption.
KEPT_LINES_SQL = """
SELECT *, CASE WHEN vm IN ('AA', 'EA', 'AS', 'ES') THEN 'consumable' ELSE 'rotable' END
          AS material_category
FROM consumption
WHERE vm IN ('AA', 'EA', 'AS', 'ES', 'YA', 'YE')
"""

#: Equivalent SQL (DuckDB) for the typed visits with their duration.
TYPED_WORKPACKS_SQL = """
SELECT *, (epoch_us(end_date) - epoch_us(start_date)) / 86400000000.0 AS duration_days
FROM workpacks
"""
