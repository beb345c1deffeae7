"""Declared schemas of the input tables and the constants that define them."""

from __future__ import annotations

from pyspark.sql import types as T

#: Voucher modes kept for material analysis: AA to aircraft, EA from aircraft,
#: AS to store, ES from store (consumables); YA install, YE removal (rotables).
CONSUMABLE_MODES = ["AA", "EA", "AS", "ES"]
ROTABLE_MODES = ["YA", "YE"]
KEPT_MODES = CONSUMABLE_MODES + ROTABLE_MODES

Q3 = T.DecimalType(18, 3)
M2 = T.DecimalType(18, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


WORKPACKS = _schema(
    ("wpno_i", T.LongType()), ("wpno", T.StringType()), ("ac_registr", T.StringType()),
    ("ac_typ", T.StringType()), ("station", T.StringType()),
    ("start_date", T.TimestampNTZType()), ("end_date", T.TimestampNTZType()),
    ("is_c_check", T.IntegerType()), ("is_eol", T.IntegerType()),
    ("is_bridging_task", T.IntegerType()), ("check_type", T.StringType()),
    ("description", T.StringType()),
)

UTILIZATION = _schema(
    ("ac_registr", T.StringType()), ("date", T.TimestampNTZType()),
    ("tah", T.DoubleType()), ("tac", T.DoubleType()),
)

CONSUMPTION = _schema(
    ("movement_id", T.LongType()), ("wpno_i", T.LongType()), ("partno", T.StringType()),
    ("qty", Q3), ("average_price", M2), ("del_date", T.TimestampNTZType()),
    ("station", T.StringType()), ("vm", T.StringType()), ("ac_registr", T.StringType()),
    ("receiver", T.StringType()), ("ata_chapter", T.StringType()),
    ("posted_at", T.TimestampNTZType()),
)

PLANNED_MATERIAL = _schema(
    ("plan_line_id", T.LongType()), ("wpno_i", T.LongType()), ("partno", T.StringType()),
    ("qty", Q3), ("average_price", M2), ("confirmed_qty", Q3),
    ("description", T.StringType()), ("tool", T.StringType()), ("mat_class", T.StringType()),
    ("externally_provisioned", T.StringType()),
)

FORECAST_REQUESTS = _schema(
    ("request_id", T.LongType()), ("requested_at", T.TimestampNTZType()),
    ("ac_registr", T.StringType()), ("ac_typ", T.StringType()), ("station", T.StringType()),
    ("aircraft_hours", T.DoubleType()), ("aircraft_cycles", T.DoubleType()),
    ("is_eol", T.IntegerType()), ("duration_days", T.DoubleType()),
    ("planned_parts_count", T.LongType()), ("planned_cost", M2),
)

UPLOAD_MANIFEST = _schema(
    ("upload_id", T.LongType()), ("file_name", T.StringType()),
    ("uploaded_at", T.TimestampNTZType()), ("column_names", T.ArrayType(T.StringType())),
    ("row_count", T.LongType()), ("read_error", T.StringType()),
)

SCHEMAS = {
    "workpacks": WORKPACKS,
    "utilization": UTILIZATION,
    "consumption": CONSUMPTION,
    "planned_material": PLANNED_MATERIAL,
    "forecast_requests": FORECAST_REQUESTS,
    "upload_manifest": UPLOAD_MANIFEST,
}

#: Defaults for optional columns that an input may lack.  A column that is
#: present keeps its nulls; only an absent column takes the default.
OPTIONAL_DEFAULTS = {
    "workpacks": {"is_eol": 0, "is_bridging_task": 0},
    "planned_material": {"confirmed_qty": 0, "description": "", "tool": "",
                         "mat_class": "", "externally_provisioned": "N"},
}
