"""As-of join of visits to aircraft utilization readings.

Each visit gets the aircraft's latest reading dated on or before its start, or
else the aircraft's earliest reading.  Visits never enter a window and never
meet more than a month of readings, however the data is skewed:

1. Readings are reduced to the best one per (aircraft, exact time) and the
   last one per (aircraft, month), both by partial aggregation.
2. A dense table of every month in each aircraft's span carries the last
   reading forward with a running ``last``; its size is bounded by the
   calendar, not by the data volume.
3. A visit takes the latest reading of its own month up to the start time
   (an equi-join on aircraft and month), else the reading carried to the end
   of the previous month (an equi-join on aircraft and month - 1).
4. The earliest-reading fallback is a per-aircraft ``min_by``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_READING = ["date", "tah", "tac"]


def _best_of_equal_time():
    # Among readings with equal time: greatest tah, then tac, nulls lowest.
    return F.struct(F.col("tah").isNotNull(), F.col("tah"), F.col("tac").isNotNull(), F.col("tac"))


def _month_index(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day) - 1


def utilization_asof(workpacks: DataFrame, utilization: DataFrame) -> DataFrame:
    """Hours and cycles of each visit's aircraft at the visit start.

    One row per visit: aircraft_hours, aircraft_cycles, hours_per_cycle,
    reading_date and source ('before_start' or 'earliest').  All null when
    the registration or start is null, or the aircraft has no reading.
    """
    readings = utilization.filter(F.col("ac_registr").isNotNull()).select("ac_registr", *_READING)
    reading_type = F.struct(*_READING)

    per_time = (readings.filter(F.col("date").isNotNull())
                .groupBy("ac_registr", "date")
                .agg(F.max_by(F.struct("tah", "tac"), _best_of_equal_time()).alias("r"))
                .select("ac_registr", "date", "r.tah", "r.tac",
                        _month_index(F.to_date("date")).alias("month")))
    per_month = (per_time.groupBy("ac_registr", "month")
                 .agg(F.max_by(reading_type, F.col("date")).alias("reading")))

    visits = (workpacks.select("wpno_i", "ac_registr", "start_date")
              .filter(F.col("ac_registr").isNotNull() & F.col("start_date").isNotNull())
              .withColumn("month", _month_index(F.to_date("start_date"))))

    # every month from an aircraft's first reading to its last reading or visit
    span = (per_month.groupBy("ac_registr").agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
            .join(visits.groupBy("ac_registr").agg(F.max("month").alias("vhi")), "ac_registr", "left")
            .select("ac_registr", F.explode(F.sequence(
                F.col("lo"), F.greatest(F.col("hi"), F.coalesce(F.col("vhi"), F.col("hi"))))).alias("month")))
    running = (Window.partitionBy("ac_registr").orderBy("month")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    carried = (span.join(per_month, ["ac_registr", "month"], "left")
               .select("ac_registr", (F.col("month") + 1).alias("month"),
                       F.last("reading", ignorenulls=True).over(running).alias("carried")))

    v, r = visits.alias("v"), per_time.alias("r")
    same_month = (v.join(r, (F.col("v.ac_registr") == F.col("r.ac_registr"))
                         & (F.col("v.month") == F.col("r.month"))
                         & (F.col("r.date") <= F.col("v.start_date")))
                  .groupBy("v.wpno_i")
                  .agg(F.max_by(F.struct("r.date", "r.tah", "r.tac"), F.col("r.date"))
                       .alias("same_month")))
    earlier_months = (visits.join(carried, ["ac_registr", "month"])
                      .select("wpno_i", "carried"))

    # Earliest reading: undated ones count as later than all dated ones.
    earliest = (readings.groupBy("ac_registr")
                .agg(F.min_by(reading_type,
                              F.struct(F.col("date").isNull(), F.col("date"),
                                       F.col("tah").isNull(), -F.col("tah"),
                                       F.col("tac").isNull(), -F.col("tac"))).alias("first")))

    chosen = (visits.join(same_month, "wpno_i", "left")
              .join(earlier_months, "wpno_i", "left")
              .join(earliest, "ac_registr", "left")
              .select("wpno_i", F.coalesce("same_month", "carried").alias("before"), "first"))
    picked = F.coalesce(F.col("before"), F.col("first"))
    source = (F.when(F.col("before").isNotNull(), F.lit("before_start"))
              .when(F.col("first").isNotNull(), F.lit("earliest")))
    resolved = chosen.select("wpno_i", picked.alias("p"), source.alias("source"))

    hours, cycles = F.col("p.tah"), F.col("p.tac")
    return (workpacks.select("wpno_i")
            .join(resolved, "wpno_i", "left")
            .select("wpno_i",
                    hours.alias("aircraft_hours"),
                    cycles.alias("aircraft_cycles"),
                    F.when(cycles != 0, hours / cycles).alias("hours_per_cycle"),
                    F.col("p.date").alias("reading_date"),
                    "source"))


#: Equivalent SQL (DuckDB): the same choice by ranking every reading of the
#: aircraft per visit, as a brute-force statement of the rule.
UTILIZATION_ASOF_SQL = """
WITH u AS (SELECT * FROM utilization WHERE ac_registr IS NOT NULL),
v AS (SELECT wpno_i, ac_registr, start_date FROM workpacks
      WHERE ac_registr IS NOT NULL AND start_date IS NOT NULL),
b AS (SELECT * FROM (
        SELECT v.wpno_i, u.date, u.tah, u.tac,
               row_number() OVER (PARTITION BY v.wpno_i
                                  ORDER BY u.date DESC, u.tah DESC NULLS LAST,
                                           u.tac DESC NULLS LAST) AS rn
        FROM v JOIN u ON u.ac_registr = v.ac_registr AND u.date <= v.start_date) WHERE rn = 1),
e AS (SELECT * FROM (
        SELECT v.wpno_i, u.date, u.tah, u.tac,
               row_number() OVER (PARTITION BY v.wpno_i
                                  ORDER BY u.date ASC NULLS LAST, u.tah DESC NULLS LAST,
                                           u.tac DESC NULLS LAST) AS rn
        FROM v JOIN u ON u.ac_registr = v.ac_registr) WHERE rn = 1),
c AS (SELECT w.wpno_i,
             CASE WHEN b.wpno_i IS NOT NULL THEN b.tah ELSE e.tah END AS aircraft_hours,
             CASE WHEN b.wpno_i IS NOT NULL THEN b.tac ELSE e.tac END AS aircraft_cycles,
             CASE WHEN b.wpno_i IS NOT NULL THEN b.date ELSE e.date END AS reading_date,
             CASE WHEN b.wpno_i IS NOT NULL THEN 'before_start'
                  WHEN e.wpno_i IS NOT NULL THEN 'earliest' END AS source
      FROM workpacks w LEFT JOIN b ON b.wpno_i = w.wpno_i LEFT JOIN e ON e.wpno_i = w.wpno_i)
SELECT wpno_i, aircraft_hours, aircraft_cycles,
       CASE WHEN aircraft_cycles <> 0 THEN aircraft_hours / aircraft_cycles END AS hours_per_cycle,
       reading_date, source
FROM c
"""
