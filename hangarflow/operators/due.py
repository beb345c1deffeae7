"""When each aircraft's next C-check is due.

Each check begins an interval that lasts until the aircraft's next one.  The last interval
is still open, and leaving it out would make intervals look shorter than they are.  So the
share of intervals that last longer than a time is estimated per aircraft type by the
product-limit method (Kaplan-Meier), which counts open ones for as long as they are known.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY = 86_400
#: Shares that differ by less are equal but for rounding.
EQUAL = 1e-9


def check_intervals(workpacks: DataFrame) -> DataFrame:
    """The interval that each C-check begins: its length in ``seconds`` and whether it has ``ended``.

    Open intervals are cut off at the latest start of any check.
    """
    checks = (workpacks.filter((F.col("is_c_check") == 1) & F.col("ac_registr").isNotNull() & F.col("start_date").isNotNull())
              .select("ac_registr", "wpno_i", F.coalesce("ac_typ", F.lit("Unknown")).alias("ac_typ"), "start_date"))
    latest = checks.agg(F.max("start_date")).scalar()
    after = F.lead("start_date").over(Window.partitionBy("ac_registr").orderBy("start_date", "wpno_i"))
    return (checks.withColumns({"after": after, "as_of": latest})
            .withColumns({"ended": F.col("after").isNotNull(),
                          "seconds": F.timestamp_diff("SECOND", F.col("start_date"), F.coalesce("after", "as_of"))}).drop("after", "as_of"))


def survival(intervals: DataFrame) -> DataFrame:
    """Per type the shares of intervals that last longer, as ``curve``: an array of ``seconds, share``.

    Has an entry for each length of an ended interval, so it grows with the different lengths.
    """
    lengths = intervals.groupBy("ac_typ", "seconds").agg(F.count("*").alias("all"), F.count_if("ended").alias("ended"))
    longest_first = Window.partitionBy("ac_typ").orderBy(F.desc("seconds"))
    shortest_first = Window.partitionBy("ac_typ").orderBy("seconds")
    steps = (lengths.withColumn("known", F.sum("all").over(longest_first))
             .withColumn("share", F.product(1 - F.col("ended") / F.col("known")).over(shortest_first)).filter("ended > 0"))
    return steps.groupBy("ac_typ").agg(F.sort_array(F.collect_list(F.struct("seconds", "share"))).alias("curve"))


def share_longer(curve: Column, seconds: Column) -> Column:
    """The share of intervals that last longer than ``seconds``."""
    passed = F.filter(curve, lambda step: step["seconds"] <= seconds)
    return F.coalesce(F.try_element_at(passed, F.lit(-1))["share"], F.lit(1.0))


def waiting_aircraft(workpacks: DataFrame) -> DataFrame:
    """The open interval of each aircraft, its type's ``curve`` and the share ``now`` that lasts longer."""
    intervals = check_intervals(workpacks)
    waiting = intervals.filter("not ended").join(survival(intervals), "ac_typ", "left")
    curve = F.coalesce("curve", F.array().cast("array<struct<seconds:bigint,share:double>>"))
    return waiting.withColumn("curve", curve).withColumn("now", share_longer(F.col("curve"), F.col("seconds")))


def chance_within(days: int) -> Column:
    """The chance that a waiting aircraft's next check starts within ``days``."""
    return 1 - share_longer(F.col("curve"), F.col("seconds") + days * DAY) / F.col("now")


def next_check_due(workpacks: DataFrame) -> DataFrame:
    """Per aircraft, when half of the checks that are still open after as long will have ended.

    ``due_days`` and ``due_date`` are null when that is beyond all known lengths.
    """
    due = F.get(F.filter("curve", lambda step: step["share"] <= F.col("now") / 2 + EQUAL), F.lit(0))["seconds"]
    return (waiting_aircraft(workpacks).withColumn("due", due)
            .select("ac_registr", "wpno_i", "ac_typ", F.col("start_date").alias("last_start"), (F.col("seconds") / DAY).alias("elapsed_days"),
                    (F.col("due") / DAY).alias("due_days"), F.timestamp_add("SECOND", F.col("due"), F.col("start_date")).alias("due_date"),
                    chance_within(365).alias("chance_1y")))
