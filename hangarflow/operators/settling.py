"""Attribute each stock movement matched by time to exactly one visit.

Movements that several overlapping visits share would count for each of them.  A
movement belongs most likely to a visit that planned its part, so as many movements as
possible get a plan line of their own, which is a greatest matching.  Movements of one
part with the same candidate visits are alike; they are counted first, and each station
and part is then a small flow problem whose size follows its visits, not its movements.
"""

from __future__ import annotations

from collections import deque

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hangarflow.operators.matching import narrow_pairs
from hangarflow.session import saved


def most_planned(supply: dict[int, int], room: dict[int, int], edges: dict[int, list[int]]) -> dict[tuple[int, int], int]:
    """How many of each group's movements go to each visit, so that the total is greatest.

    ``supply`` counts the movements of a group, ``room`` the plan lines of a visit and
    ``edges`` lists the visits of a group.  While a group has movements left, the shortest
    chain is sought in which each group on the way moves some to another of its visits.
    """
    flow, room = {}, dict(room)
    holders: dict[int, set[int]] = {visit: set() for visit in room}
    for group, left in supply.items():
        while left:
            came, queue, end = {group: None}, deque([group]), None
            via: dict[int, int] = {}
            while queue and end is None:
                at = queue.popleft()
                for visit in edges[at]:
                    if visit in via:
                        continue
                    via[visit] = at
                    if room[visit]:
                        end = visit
                        break
                    for other in holders[visit] - came.keys():
                        came[other] = visit
                        queue.append(other)
            if end is None:
                break
            chain, visit = [], end  # pairs of a group and the visit that it gets more of
            while visit is not None:
                chain.append((via[visit], visit))
                visit = came[via[visit]]
            moved = min(left, room[end], *(flow[other, came[other]] for other, _ in chain if came[other] is not None))
            for at, visit in chain:
                flow[at, visit] = flow.get((at, visit), 0) + moved
                holders[visit].add(at)
                if (before := came[at]) is not None:
                    flow[at, before] -= moved
                    if not flow[at, before]:
                        holders[before].discard(at)
            room[end] -= moved
            left -= moved
    return {pair: count for pair, count in flow.items() if count}


def _flows(rows: pa.Table) -> pa.Table:
    """Planned movements of each group (``kind``) and visit of one station and part."""
    edges, supply, room = {}, {}, {}
    for row in rows.select(["kind", "movements", "wpno_i", "plan_lines"]).to_pylist():
        edges.setdefault(row["kind"], []).append(row["wpno_i"])
        supply[row["kind"]], room[row["wpno_i"]] = row["movements"], row["plan_lines"]
    found = most_planned(supply, room, edges)
    columns = zip(*[(*pair, count) for pair, count in found.items()], strict=True) if found else ([], [], [])
    return pa.table([pa.array(c, pa.int64()) for c in columns], ["kind", "wpno_i", "planned"])


def settle_attribution(workpacks: DataFrame, kept: DataFrame, planned: DataFrame) -> DataFrame:
    """One visit for every movement that visits match by time, and whether it takes a plan line there.

    Returns ``movement_id, partno, average_price, candidates, wpno_i, planned``.  Copies of a
    movement count once.  Candidates are the visits of the movement's lowest tier.  Movements
    without a plan line are spread evenly over their candidates.
    """
    pairs = narrow_pairs(workpacks, kept).withColumn("pair", F.struct("match_tier", "wpno_i"))
    lowest = lambda pair: pair["match_tier"] == F.array_min("pairs")["match_tier"]
    movements = saved(
        pairs.groupBy("movement_id").agg(F.collect_set("pair").alias("pairs"), F.max(F.struct("station", "partno", "average_price")).alias("line"))
        .select("movement_id", "line.*", F.sort_array(F.transform(F.filter("pairs", lowest), lambda pair: pair["wpno_i"])).alias("visits"))
        .withColumn("kind", F.xxhash64("partno", "visits")))
    plan_lines = planned.groupBy("wpno_i", "partno").agg(F.count("*").alias("plan_lines"))
    flows = (movements.groupBy("station", "partno", "kind", "visits").agg(F.count("*").alias("movements"))
             .select("*", F.explode("visits").alias("wpno_i")).drop("visits").join(plan_lines, ["wpno_i", "partno"])
             .groupBy("station", "partno").applyInArrow(_flows, "kind long, wpno_i long, planned long"))
    # the first movements of a kind take its plan lines, visit after visit
    before = Window.partitionBy("kind").orderBy("wpno_i")
    taken = (flows.withColumn("upto", F.sum("planned").over(before))
             .groupBy("kind").agg(F.sort_array(F.collect_list(F.struct("upto", "wpno_i"))).alias("taken")))
    nth = F.row_number().over(Window.partitionBy("kind").orderBy("movement_id"))
    place = F.get(F.filter("taken", lambda t: t["upto"] >= F.col("nth")), F.lit(0))["wpno_i"]
    spread = F.get("visits", F.pmod(F.xxhash64("movement_id"), F.size("visits")).cast("int"))
    return (movements.withColumn("nth", nth).join(taken, "kind", "left").withColumn("place", place)
            .select("movement_id", "partno", "average_price", F.size("visits").alias("candidates"),
                    F.coalesce("place", spread).alias("wpno_i"), F.col("place").isNotNull().alias("planned")))


def settled_totals(settled: DataFrame) -> DataFrame:
    """Lines and cost of each visit, every movement counted for one visit only."""
    return (settled.groupBy("wpno_i").agg(F.count("*").alias("lines"), F.count_if("planned").alias("planned_lines"),
                                          F.coalesce(F.sum("average_price"), F.lit(0)).cast("decimal(38,2)").alias("cost")))
