"""Parts that C-checks of an aircraft type need together, as kits to preload.

A kit is a closed set of parts: no further part was issued at all of its checks.  Closed
sets are grown breadth first.  Each one takes a further part, and then all parts that the
checks left over have in common.  A set is kept only if this adds no part that sorts before
the one taken, so each is reached on one way only and none is looked up again.  Sets that
have too few checks are not grown.  A turn is a few joins on the check and counts on the set
and part, so neither a common part nor a type with most checks meets in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hangarflow.session import saved

#: Checks that a kit needs at least, and their share of the type's checks.
LEAST_CHECKS = 3
LEAST_SHARE_PCT = 5


def _issued_parts(issued: DataFrame) -> DataFrame:
    """Parts issued at each check, without those too rare for a kit.

    ``type_checks`` counts the checks of the type and ``part_checks`` those with the part.
    """
    parts = (issued.filter("partno is not null").groupBy("ac_typ", "wpno_i", "partno")
             .agg(F.coalesce(F.sum("consumed_cost"), F.lit(0)).alias("cost")))
    parts = saved(parts)
    checks = parts.select("ac_typ", "wpno_i").distinct().groupBy("ac_typ").agg(F.count("*").alias("type_checks"))
    common = (parts.groupBy("ac_typ", "partno").agg(F.count("*").alias("part_checks")).join(checks, "ac_typ")
              .filter((F.col("part_checks") >= LEAST_CHECKS) & (F.col("part_checks") * 100 >= F.col("type_checks") * LEAST_SHARE_PCT)))
    return saved(parts.join(common, ["ac_typ", "partno"]))


def _grown(sets: DataFrame, members: DataFrame, parts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Closed sets with one more part taken, and the checks of each one."""
    enough = (F.col("checks") >= LEAST_CHECKS) & (F.col("checks") * 100 >= F.col("type_checks") * LEAST_SHARE_PCT)
    held = members.join(parts.select("wpno_i", "ac_typ", "partno", "type_checks"), "wpno_i")
    taken = (held.groupBy("set_id", "ac_typ", F.col("partno").alias("taken")).agg(F.count("*").alias("checks"), F.first("type_checks").alias("type_checks"))
             .filter(enough).join(sets.select("set_id", F.col("taken").alias("last"), F.col("parts").alias("before")), "set_id")
             .filter(F.coalesce(F.col("taken") > F.col("last"), F.lit(True)) & ~F.array_contains("before", F.col("taken")))
             .withColumn("new_id", F.monotonically_increasing_id()))
    taken = saved(taken)
    left = saved(held.withColumnRenamed("partno", "taken").select("set_id", "ac_typ", "taken", "wpno_i")
                 .join(taken.select("set_id", "ac_typ", "taken", "new_id"), ["set_id", "ac_typ", "taken"]).select(F.col("new_id").alias("set_id"), "wpno_i"))
    shared = (left.join(parts, "wpno_i").groupBy("set_id", "ac_typ", "partno")
              .agg(F.count("*").alias("with_part"), F.sum("cost").alias("cost"), F.first("part_checks").alias("part_checks")))
    grown = (shared.join(taken.drop("set_id", "ac_typ").withColumnRenamed("new_id", "set_id"), "set_id").filter("with_part = checks")
             .groupBy("set_id", "ac_typ", "taken", "before", "checks", "type_checks")
             .agg(F.sort_array(F.collect_list("partno")).alias("parts"), F.sum("cost").alias("cost"), F.max("part_checks").alias("most_common")))
    earlier = lambda column: F.filter(column, lambda part: part < F.col("taken"))
    kept = saved(grown.filter(F.size(earlier("parts")) == F.size(earlier("before"))).drop("before"))
    return kept, left.join(kept.select("set_id"), "set_id", "left_semi")


def find_part_kits(issued: DataFrame) -> DataFrame:
    """Every set of two or more parts that enough checks of a type were issued together.

    ``issued`` has a row for each line: ``ac_typ, wpno_i, partno, consumed_cost``.  Repeated
    lines add to the cost only; lines without a part are left out.  ``confidence_pct`` is the
    share of checks that needed the whole kit among those that needed its most common part.
    """
    parts = _issued_parts(issued)
    # the empty set, which all types share, comes first
    members = parts.select(F.lit(0).cast("long").alias("set_id"), "wpno_i").distinct()
    sets = parts.sparkSession.createDataFrame([(0, None, [])], "set_id long, taken string, parts array<string>")
    found = []
    while not found or not sets.isEmpty():
        sets, members = _grown(sets, members, parts)
        found.append(sets)
    kits = reduce(DataFrame.unionByName, found).filter(F.size("parts") > 1)
    share = lambda whole: F.col("checks") / F.col(whole) * 100
    return kits.select("ac_typ", "parts", "checks", share("type_checks").alias("share_pct"), share("most_common").alias("confidence_pct"),
                       (F.col("cost").cast("double") / F.col("checks")).alias("avg_cost"))
