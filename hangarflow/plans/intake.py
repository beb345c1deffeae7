"""Jobs over uploads and raw tables: classification and profiling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hangarflow.session import dataset_tag, shared_dir
from hangarflow.sources import ingest, profiling
from hangarflow.sources.tables import Tables

#: The input tables, in profile order.
INPUT_TABLES = ["workpacks", "utilization", "consumption", "planned_material",
                "forecast_requests", "upload_manifest"]


def _stored(spark: SparkSession, tables_dir: str, table: str, fmt: str = "parquet") -> DataFrame:
    return spark.read.format(fmt).load(f"{tables_dir.rstrip('/')}/{table}.{fmt}")


def ingest_uploads(spark: SparkSession, tables_dir: str, catalogue: str | None = None) -> DataFrame:
    """Classify and validate uploads, and store the current one of each role.

    ``catalogue`` is the folder that keeps the stored tables of earlier uploads, by
    default one for each input folder.
    """
    uploads = Tables(spark, tables_dir).uploads
    report = ingest.ingest_uploads(uploads)
    folder = catalogue or f"{shared_dir(spark)}/hangarflow/uploads/{dataset_tag(tables_dir)}"
    ingest.store_current(report, uploads, folder)
    return report


def profile_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column profile of every input table, as stored; prints five rows of each."""
    out = None
    for table in INPUT_TABLES:
        stored = _stored(spark, tables_dir, table)
        print(table)
        stored.show(5, truncate=60)
        p = profiling.profile_columns(stored, table)
        out = p if out is None else out.unionByName(p)
    return out


def table_samples(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """Up to n sample rows of every input table, as JSON text."""
    out = None
    for table in INPUT_TABLES:
        s = profiling.sample_rows(_stored(spark, tables_dir, table), table, n)
        out = s if out is None else out.unionByName(s)
    return out


def profile_workpack_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Value frequencies of the visit columns chosen by name."""
    return profiling.profile_values(_stored(spark, tables_dir, "workpacks"))
