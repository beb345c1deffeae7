"""Attribute stock movements to maintenance visits.

A visit takes the kept lines booked to its key (direct match).  A visit with no
direct match takes the unkeyed kept lines delivered at its station inside its
window (interval match), narrowed to the first non-empty tier: same aircraft,
receiver text naming the aircraft, or all candidates.

The interval join is an equi-join on (station, time bin) with the exact window
test as a residual.  Each visit is expanded into the few weekly bins its window
covers and each line falls in exactly one bin, so no pair is produced twice and
a busy station is spread over many join keys instead of one.

Pairs grow with the product of visits and lines, so totals of visits are not added up
from them but taken from running totals of the lines.  A stream has no running totals:
there, pairs are aggregated per (visit, tier, station) straight out of the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hangarflow.session import saved

#: Width of the time bins of the interval join, in days.
BIN_DAYS = 7

#: Stands for the bin of a line that names its visit.
BOOKED = -1_000_000

DIRECT = "WPNO_I"
BY_TIME = "TIME+STATION+RECEIVER"

_LINE_VALUES = ["movement_id", "partno", "qty", "average_price", "del_date", "station",
                "material_category"]


def _day_bin(ts: Column) -> Column:
    return F.floor(F.unix_date(F.to_date(ts)) / F.lit(BIN_DAYS))


def direct_pairs(workpacks: DataFrame, kept: DataFrame) -> DataFrame:
    """Kept lines whose key names a known visit, paired with that visit."""
    keys = workpacks.select("wpno_i")
    return (kept.filter(F.col("wpno_i").isNotNull())
            .join(keys, "wpno_i", "inner")
            .select("wpno_i", *_LINE_VALUES))


def match_direct(workpacks: DataFrame, kept: DataFrame) -> DataFrame:
    """One row per visit and kept line booked to its key; repeats stay."""
    return direct_pairs(workpacks, kept)


def weekly_windows(visits: DataFrame) -> DataFrame:
    """Each visit once for every week that its window touches, as ``bin``."""
    return (visits.filter(F.col("end_date") >= F.col("start_date"))
            .withColumn("bin", F.explode(F.sequence(_day_bin(F.col("start_date")), _day_bin(F.col("end_date"))))))


def weekly_deliveries(lines: DataFrame) -> DataFrame:
    """The delivered lines with their week, as ``bin``."""
    return lines.filter(F.col("del_date").isNotNull()).withColumn("bin", _day_bin(F.col("del_date")))


def deliveries_during(visits: DataFrame, lines: DataFrame) -> DataFrame:
    """Pairs of a visit and a line delivered at its station inside its window.

    Same station exactly and start_date <= del_date <= end_date.  Columns of the
    lines come with the visit's ``wpno_i`` and ``visit_ac_registr``; ``lines``
    may not have these names.
    """
    windows = weekly_windows(visits).select("wpno_i", "station", "start_date", "end_date", F.col("ac_registr").alias("visit_ac_registr"), "bin")
    return (weekly_deliveries(lines)
            .join(windows, ["station", "bin"])
            .filter(F.col("del_date").between(F.col("start_date"), F.col("end_date")))
            .drop("bin", "start_date", "end_date"))


def _time_tier() -> Column:
    """1 same registration, 2 receiver names the registration, 3 otherwise."""
    reg = F.col("visit_ac_registr")
    return (F.when(reg.isNull(), F.lit(3))
            .when(F.col("line_ac_registr") == reg, F.lit(1))
            .when(F.lower(F.col("receiver")).contains(F.lower(reg)), F.lit(2))
            .otherwise(F.lit(3)))


def interval_pairs(workpacks: DataFrame, kept: DataFrame) -> DataFrame:
    """Candidate pairs of unkeyed kept lines and visits without a direct match.

    Carries the line's values and the pair's tier.
    """
    booked = kept.filter(F.col("wpno_i").isNotNull()).select("wpno_i").distinct()
    visits = workpacks.join(booked, "wpno_i", "left_anti")
    lines = (kept.filter(F.col("wpno_i").isNull())
             .select(*_LINE_VALUES, F.col("ac_registr").alias("line_ac_registr"), "receiver"))
    return deliveries_during(visits, lines).select(
        "wpno_i", *_LINE_VALUES, "visit_ac_registr", "line_ac_registr", "receiver", _time_tier().alias("pair_tier"))


def match_interval(workpacks: DataFrame, kept: DataFrame) -> DataFrame:
    """Candidate pairs by station and delivery inside the visit window."""
    return interval_pairs(workpacks, kept).select(
        "wpno_i", "movement_id", "del_date", "visit_ac_registr", "line_ac_registr", "receiver")


def narrow_pairs(workpacks: DataFrame, kept: DataFrame) -> DataFrame:
    """Interval pairs of each visit's lowest non-empty tier, with the line's part and price.

    A pair's own tier is the lowest tier it belongs to, so the visit's tier is
    the least pair tier and the kept pairs are exactly those of that tier.
    The pairs are written once and read for both the visits' tiers and the rows.
    """
    pairs = saved(interval_pairs(workpacks, kept)
                  .select("wpno_i", "movement_id", "partno", "average_price", "station", "pair_tier"))
    visit_tier = pairs.groupBy("wpno_i").agg(F.min("pair_tier").cast("int").alias("match_tier"))
    return (pairs.join(visit_tier, "wpno_i").filter(F.col("pair_tier") == F.col("match_tier"))
            .drop("pair_tier"))


def match_narrow(workpacks: DataFrame, kept: DataFrame) -> DataFrame:
    """Visit, line and tier of the interval pairs that each visit keeps."""
    return narrow_pairs(workpacks, kept).select("wpno_i", "movement_id", "match_tier")


def shared_movements(workpacks: DataFrame, kept: DataFrame) -> DataFrame:
    """Movements attributed to more than one visit, and the cost counted too often.

    Copies of a movement (equal ``movement_id``) give one row.
    """
    matched = (match_narrow(workpacks, kept).select("movement_id", "wpno_i").distinct()
               .groupBy("movement_id").agg(F.sort_array(F.collect_list("wpno_i")).alias("wpno_is")).filter(F.size("wpno_is") > 1))
    lines = (kept.filter(F.col("wpno_i").isNull()).groupBy("movement_id")
             .agg(F.count(F.lit(1)).alias("copies"),
                  F.max(F.struct("partno", "station", "del_date", "average_price")).alias("line")))
    over = F.col("average_price") * F.col("copies") * (F.size("wpno_is") - 1)
    return (matched.join(lines, "movement_id").select("movement_id", "line.*", "copies", "wpno_is")
            .select("movement_id", "partno", "station", "del_date", "average_price", "copies",
                    F.size("wpno_is").alias("visits"), "wpno_is", over.cast("decimal(38,2)").alias("overcounted_cost")))


def station_partials(pairs: DataFrame, keys: list[str]) -> DataFrame:
    """Mergeable totals per key and station: counts, sums, first and last date."""
    cat = F.col("material_category")
    return (pairs.groupBy(*keys, "station").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.abs("qty")).alias("qty"),
        F.sum("average_price").alias("cost"),
        F.count_if(cat == "consumable").alias("n_cons"),
        F.count_if(cat == "rotable").alias("n_rot"),
        F.sum(F.when(cat == "consumable", F.col("average_price"))).alias("cost_cons"),
        F.sum(F.when(cat == "rotable", F.col("average_price"))).alias("cost_rot"),
        F.min("del_date").alias("first"),
        F.max("del_date").alias("last")))


def _tier_totals(partials: DataFrame, keys: list[str]) -> DataFrame:
    station = F.col("station")
    return partials.groupBy(*keys).agg(
        F.sum("n").alias("n"), F.sum("qty").alias("qty"), F.sum("cost").alias("cost"),
        F.sum("n_cons").alias("n_cons"), F.sum("n_rot").alias("n_rot"),
        F.sum("cost_cons").alias("cost_cons"), F.sum("cost_rot").alias("cost_rot"),
        F.min("first").alias("first"), F.max("last").alias("last"),
        # most frequent station, ties to the smallest string
        F.min_by(station, F.when(station.isNotNull(), F.struct(-F.col("n"), station)))
        .alias("mode_station"))


def tier_contributions(workpacks: DataFrame, kept: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Every attributed (visit, tier, line) in one pass over the lines: tier 0 by key, 1-3 by time.

    A line with a key looks for that visit, any other for the visits at its station in its
    week.  Visits with booked lines are paired by time as well, as tier 0 comes first anyway
    and a stream cannot know yet whether a keyed line will still arrive.  ``carry`` names
    further columns of the lines to keep.
    """
    window = F.when(F.col("end_date") >= F.col("start_date"),
                    F.sequence(_day_bin(F.col("start_date")), _day_bin(F.col("end_date"))))
    bins = F.concat(F.array(F.lit(BOOKED).cast("long")), F.coalesce(window, F.array().cast("array<bigint>")))
    booked = F.col("bin") == BOOKED
    visits = (workpacks.select("wpno_i", "station", "start_date", "end_date",
                               F.col("ac_registr").alias("visit_ac_registr"), F.explode(bins).alias("bin"))
              .withColumns({"key": F.when(booked, F.col("wpno_i")).otherwise(0),
                            "place": F.when(booked, F.lit("")).otherwise(F.col("station"))}).drop("station"))
    keyed = F.col("wpno_i").isNotNull()
    values = ["qty", "average_price", "del_date", "station", "material_category", *carry]
    lines = kept.select(*values, F.col("ac_registr").alias("line_ac_registr"), "receiver",
                        F.coalesce("wpno_i", F.lit(0)).alias("key"),
                        F.when(keyed, F.lit("")).otherwise(F.col("station")).alias("place"),
                        F.when(keyed, F.lit(BOOKED)).otherwise(_day_bin(F.col("del_date"))).alias("bin"))
    return (lines.join(visits, ["key", "place", "bin"])
            .filter(booked | F.col("del_date").between(F.col("start_date"), F.col("end_date")))
            .select("wpno_i", F.when(booked, F.lit(0)).otherwise(_time_tier()).alias("tier"), *values))


def _named_in(texts: DataFrame, registrations: DataFrame) -> DataFrame:
    """Each receiver text with every registration (lower case) that it holds.

    Pieces of the texts that are as long as a registration are looked up by equality, so
    texts and registrations are never compared pair by pair.
    """
    names = registrations.select(F.lower("ac_registr").alias("name")).filter("name is not null").distinct()
    lengths = names.agg(F.collect_set(F.length("name"))).scalar()
    text, n = F.lower("receiver"), F.col("length")
    starts = F.when(F.length(text) >= n, F.sequence(F.lit(1), F.length(text) - n + 1))
    return (texts.select("receiver").filter("receiver is not null").distinct().withColumn("lengths", lengths)
            .select("receiver", F.explode("lengths").alias("length"))
            .select("receiver", F.explode(F.transform(starts, lambda at: F.substring(text, at, n))).alias("name")).distinct()
            .join(names, "name"))


#: What running totals add up; what isn't consumable is rotable.
_SUMS = {"n": "bigint", "qty": "decimal(28,3)", "cost": "decimal(28,2)", "n_cons": "bigint", "cost_cons": "decimal(28,2)"}


def totals_during(workpacks: DataFrame, lines: DataFrame) -> DataFrame:
    """Totals of the lines delivered at each visit's station in its window, per visit and tier.

    Tier 1 has the lines of the same registration, tier 2 those whose receiver names it and
    tier 3 all.  A total is the running total at the window's end less the one before its
    start, so a line is read once, however many visits were open.  Running totals restart
    every day, which spreads a busy station, and the totals of the days before are added.
    """
    cat, price = F.col("material_category"), F.col("average_price")
    values = {"n": F.lit(1), "qty": F.abs("qty"), "cost": price, "n_cons": (cat == "consumable").cast("int"),
              "cost_cons": F.when(cat == "consumable", price)}
    delivered = (lines.filter(F.col("del_date").isNotNull() & F.col("station").isNotNull())
                 .select("station", "ac_registr", "receiver", F.col("del_date").alias("at"), F.col("del_date").alias("date"), F.lit(1).alias("step"),
                         *[F.coalesce(v.cast(_SUMS[c]), F.lit(0).cast(_SUMS[c])).alias(c) for c, v in values.items()]))
    windows = workpacks.filter(F.col("end_date") >= F.col("start_date"))
    given = ["station", "at", "date", "step", *_SUMS]
    rows = (delivered.select(F.lit(3).alias("tier"), F.lit("").alias("name"), *given)
            .unionByName(delivered.filter("ac_registr is not null").select(F.lit(1).alias("tier"), F.col("ac_registr").alias("name"), *given))
            .unionByName(delivered.join(_named_in(delivered, windows), "receiver").select(F.lit(2).alias("tier"), "name", *given)))
    # a window's edges: before all lines of its first moment, after all lines of its last
    registration = F.col("ac_registr")
    tiers = F.array(*[F.struct(F.lit(tier).alias("tier"), name.alias("name")) for tier, name in ((1, registration), (2, F.lower(registration)), (3, F.lit("")))])
    edges = F.array(F.struct(F.col("start_date").alias("at"), F.lit(0).alias("step")), F.struct(F.col("end_date").alias("at"), F.lit(2).alias("step")))
    points = (windows.select("station", F.struct("wpno_i", "start_date", "end_date").alias("visit"), F.explode(F.filter(tiers, lambda t: t["name"].isNotNull())).alias("t"), edges.alias("edges"))
              .select("station", "visit", "t.*", F.inline("edges")))
    # few lines name one aircraft, so only the running totals of all lines restart every day
    both = (rows.unionByName(points, allowMissingColumns=True)
            .withColumns({"day": F.when(F.col("tier") == 3, F.to_date("at")).otherwise(F.date_from_unix_date(F.lit(0))), "first": F.col("date"), "last": F.col("date")}))
    group = ["station", "tier", "name"]

    def running(keys: list[str], order: list[str], until: int) -> dict[str, Column]:
        forward = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, until)
        backward = Window.partitionBy(*keys).orderBy(*[F.desc(c) for c in order]).rowsBetween(Window.unboundedPreceding, until)
        return {**{c: F.coalesce(F.sum(c).over(forward), F.lit(0)) for c in _SUMS}, "last": F.max("last").over(forward), "first": F.min("first").over(backward)}

    days = both.filter("tier = 3").groupBy(*group, "day").agg(*[F.sum(c).alias(c) for c in _SUMS], F.min("first").alias("first"), F.max("last").alias("last"))
    other = days.select(*group, "day", *[c.alias(f"other_{name}") for name, c in running(group, ["day"], -1).items()])
    edges = both.select("*", *[c.alias(f"own_{name}") for name, c in running([*group, "day"], ["at", "step"], 0).items()]).filter("visit is not null")
    within = lambda c: F.sum((F.col("step") - 1) * (F.col(f"own_{c}") + F.coalesce(f"other_{c}", F.lit(0))))
    return (edges.join(other, [*group, "day"], "left").groupBy("visit", "station", "tier")
            .agg(*[within(c).cast(kind).alias(c) for c, kind in _SUMS.items()],
                 F.max(F.when(F.col("step") == 0, F.least("own_first", "other_first"))).alias("first"),
                 F.max(F.when(F.col("step") == 2, F.greatest("own_last", "other_last"))).alias("last"))
            .filter("n > 0").select("visit.wpno_i", "tier", "station", *_SUMS, (F.col("n") - F.col("n_cons")).alias("n_rot"),
                                    (F.col("cost") - F.col("cost_cons")).cast("decimal(28,2)").alias("cost_rot"), "first", "last"))


def matched_consumption(workpacks: DataFrame, kept: DataFrame) -> DataFrame:
    """Consumption totals of each visit with at least one attributed line."""
    booked = station_partials(direct_pairs(workpacks, kept).withColumn("tier", F.lit(0)), ["wpno_i", "tier"])
    return totals_from_partials(booked.unionByName(totals_during(workpacks, kept.filter("wpno_i is null"))))


def totals_from_partials(partials: DataFrame, keys: tuple[str, ...] = ("wpno_i",)) -> DataFrame:
    """Per-visit totals of the lowest tier, from (visit, tier, station) partials.

    Tier 0 (direct) beats any interval tier, and among interval tiers the
    lowest present wins, which is the tier the narrowing keeps.
    """
    totals = _tier_totals(partials, [*keys, "tier"])
    value_cols = [c for c in totals.columns if c not in (*keys, "tier")]
    best = (totals
            .groupBy(*keys)
            .agg(F.min_by(F.struct("tier", *value_cols), F.col("tier")).alias("t"))
            .select(*keys, "t.*"))
    dec = "decimal(28,2)"
    return best.select(
        *keys,
        F.col("tier").cast("int").alias("match_tier"),
        F.when(F.col("tier") == 0, F.lit(DIRECT)).otherwise(F.lit(BY_TIME))
        .alias("consumption_matched_by"),
        F.col("n").cast("bigint").alias("consumed_parts_count"),
        F.coalesce(F.col("qty"), F.lit(0)).cast("decimal(28,3)").alias("consumed_qty"),
        F.coalesce(F.col("cost"), F.lit(0)).cast(dec).alias("consumed_cost"),
        F.col("n_cons").cast("bigint").alias("consumable_parts_count"),
        F.col("n_rot").cast("bigint").alias("rotable_parts_count"),
        F.coalesce(F.col("cost_cons"), F.lit(0)).cast(dec).alias("consumable_cost"),
        F.coalesce(F.col("cost_rot"), F.lit(0)).cast(dec).alias("rotable_cost"),
        F.col("first").alias("consumption_start_date"),
        F.col("last").alias("consumption_end_date"),
        F.col("mode_station").alias("consumption_station"))


_KEPT = """(SELECT *, CASE WHEN vm IN ('AA', 'EA', 'AS', 'ES') THEN 'consumable' ELSE 'rotable' END
                  AS material_category
           FROM consumption WHERE vm IN ('AA', 'EA', 'AS', 'ES', 'YA', 'YE'))"""

#: Equivalent SQL (DuckDB) for the interval candidates with each pair's tier,
#: written as a plain range join.
INTERVAL_PAIRS_SQL = f"""
SELECT v.wpno_i, k.movement_id, k.partno, k.qty, k.average_price, k.del_date, k.station,
       k.material_category, v.ac_registr AS visit_ac_registr, k.ac_registr AS line_ac_registr,
       k.receiver,
       CASE WHEN v.ac_registr IS NULL THEN 3
            WHEN k.ac_registr = v.ac_registr THEN 1
            WHEN contains(lower(k.receiver), lower(v.ac_registr)) THEN 2
            ELSE 3 END AS pair_tier
FROM workpacks v
JOIN {_KEPT} k
  ON k.wpno_i IS NULL AND k.station = v.station
 AND k.del_date BETWEEN v.start_date AND v.end_date
WHERE v.start_date IS NOT NULL AND v.end_date IS NOT NULL
  AND v.wpno_i NOT IN (SELECT wpno_i FROM {_KEPT} WHERE wpno_i IS NOT NULL)
"""

MATCH_DIRECT_SQL = f"""
SELECT k.wpno_i, k.movement_id, k.partno, k.qty, k.average_price, k.del_date, k.station,
       k.material_category
FROM {_KEPT} k JOIN workpacks w ON w.wpno_i = k.wpno_i
"""

MATCH_INTERVAL_SQL = f"""
SELECT wpno_i, movement_id, del_date, visit_ac_registr, line_ac_registr, receiver
FROM ({INTERVAL_PAIRS_SQL})
"""

MATCH_NARROW_SQL = f"""
WITH p AS ({INTERVAL_PAIRS_SQL})
SELECT p.wpno_i, p.movement_id, p.pair_tier AS match_tier
FROM p JOIN (SELECT wpno_i, min(pair_tier) AS t FROM p GROUP BY wpno_i) m
  ON m.wpno_i = p.wpno_i AND m.t = p.pair_tier
"""

#: Equivalent SQL (DuckDB) for the movements that several visits share.
SHARED_MOVEMENTS_SQL = f"""
WITH m AS (SELECT movement_id, list_sort(list(DISTINCT wpno_i)) AS wpno_is FROM ({MATCH_NARROW_SQL}) GROUP BY movement_id),
c AS (SELECT movement_id, any_value(partno) AS partno, any_value(station) AS station, any_value(del_date) AS del_date,
             any_value(average_price) AS average_price, count(*) AS copies
      FROM consumption WHERE wpno_i IS NULL AND vm IN ('AA', 'EA', 'AS', 'ES', 'YA', 'YE') GROUP BY movement_id)
SELECT c.*, len(wpno_is) AS visits, wpno_is, average_price * copies * (len(wpno_is) - 1) AS overcounted_cost
FROM m JOIN c USING (movement_id) WHERE len(wpno_is) > 1
"""

#: Equivalent SQL (DuckDB) for the per-visit totals of attributed lines.
MATCHED_CONSUMPTION_SQL = f"""
WITH p AS ({INTERVAL_PAIRS_SQL}),
narrow AS (SELECT p.* FROM p JOIN (SELECT wpno_i, min(pair_tier) AS t FROM p GROUP BY wpno_i) m
             ON m.wpno_i = p.wpno_i AND m.t = p.pair_tier),
a AS (SELECT wpno_i, 0 AS tier, qty, average_price, del_date, station, material_category
      FROM ({MATCH_DIRECT_SQL})
      UNION ALL
      SELECT wpno_i, pair_tier, qty, average_price, del_date, station, material_category
      FROM narrow),
s AS (SELECT wpno_i, station FROM (
        SELECT wpno_i, station, row_number() OVER (PARTITION BY wpno_i
                                                   ORDER BY count(*) DESC, station) AS rn
        FROM a WHERE station IS NOT NULL GROUP BY wpno_i, station) WHERE rn = 1)
SELECT a.wpno_i, CAST(min(tier) AS INTEGER) AS match_tier,
       CASE WHEN min(tier) = 0 THEN 'WPNO_I' ELSE 'TIME+STATION+RECEIVER' END
           AS consumption_matched_by,
       count(*) AS consumed_parts_count,
       coalesce(sum(abs(qty)), 0) AS consumed_qty,
       coalesce(sum(average_price), 0) AS consumed_cost,
       count(*) FILTER (WHERE material_category = 'consumable') AS consumable_parts_count,
       count(*) FILTER (WHERE material_category = 'rotable') AS rotable_parts_count,
       coalesce(sum(average_price) FILTER (WHERE material_category = 'consumable'), 0)
           AS consumable_cost,
       coalesce(sum(average_price) FILTER (WHERE material_category = 'rotable'), 0)
           AS rotable_cost,
       min(del_date) AS consumption_start_date,
       max(del_date) AS consumption_end_date,
       any_value(s.station) AS consumption_station
FROM a LEFT JOIN s ON s.wpno_i = a.wpno_i
GROUP BY a.wpno_i
"""
