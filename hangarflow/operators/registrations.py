"""Find the known aircraft behind registrations as people write them.

Names are compared in a clean form: ASCII letters and digits only, in upper case.  What
equals no known aircraft may be a typo.  Two names that are one edit apart become equal
when each loses one character or none, so an index of these shortened forms finds them
with an equi-join; the pairs that it proposes are then checked for a single edit.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters from which a name can be a typo; shorter ones are one edit from too many.
TYPO_LENGTH = 5


def clean(text: Column) -> Column:
    return F.upper(F.regexp_replace(text, "[^A-Za-z0-9]", ""))


def _shortened(name: Column) -> Column:
    """The name itself and all forms of it that lack one character."""
    without = lambda i: F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.length(name)))
    return F.array_distinct(F.array_append(F.transform(F.sequence(F.lit(1), F.length(name)), without), name))


def single_edit(a: Column, b: Column) -> Column:
    """Whether one added, dropped or replaced character, or two swapped neighbours, make ``a`` into ``b``."""
    swapped = lambda i: F.concat(F.substring(a, F.lit(1), i - 1), F.substring(a, i + 1, F.lit(1)), F.substring(a, i, F.lit(1)),
                                 F.substring(a, i + 2, F.length(a))) == b
    swap = F.when((F.length(a) == F.length(b)) & (F.length(a) > 1), F.exists(F.sequence(F.lit(1), F.length(a) - 1), swapped))
    return (F.levenshtein(a, b) == 1) | F.coalesce(swap, F.lit(False))


def known_aircraft(utilization: DataFrame) -> DataFrame:
    """Clean forms of all aircraft with readings, named by their most frequent spelling."""
    spellings = utilization.groupBy("ac_registr").agg(F.count("*").alias("n")).withColumn("known", clean(F.col("ac_registr")))
    return (spellings.filter("known != ''").groupBy("known")
            .agg(F.min_by("ac_registr", F.struct(-F.col("n"), "ac_registr")).alias("aircraft")))


def written_names(workpacks: DataFrame, requests: DataFrame, consumption: DataFrame) -> DataFrame:
    """Every distinct text that may name an aircraft, with its source, lines and clean ``names``."""
    sources = [("workpacks", workpacks, "ac_registr"), ("forecast_requests", requests, "ac_registr"),
               ("consumption", consumption, "ac_registr"), ("receiver", consumption, "receiver")]
    texts = reduce(DataFrame.unionByName, [
        table.filter(F.col(column).isNotNull()).groupBy(F.col(column).alias("text")).agg(F.count("*").alias("lines")).withColumn("source", F.lit(source))
        for source, table, column in sources])
    words = F.when(F.col("source") == "receiver", F.split("text", r"\s+")).otherwise(F.array("text"))
    return texts.select("source", "text", "lines", F.filter(F.array_distinct(F.transform(words, clean)), lambda n: n != "").alias("names"))


def resolve_aircraft(utilization: DataFrame, workpacks: DataFrame, requests: DataFrame, consumption: DataFrame) -> DataFrame:
    """``source, text, lines, how, aircraft`` for every distinct text.

    ``how`` is 'same' when one known aircraft equals a name, else 'typo' when one is a single
    edit away, 'ambiguous' when several are, at either stage, and otherwise 'unknown'.
    """
    known = known_aircraft(utilization)
    texts = written_names(workpacks, requests, consumption)
    names = texts.select(F.explode("names").alias("name")).distinct()
    same = names.join(known, F.col("name") == F.col("known")).select("name", "aircraft", F.lit("same").alias("by"))
    index = known.select("known", "aircraft", F.explode(_shortened(F.col("known"))).alias("short"))
    typos = (names.filter(F.length("name") >= TYPO_LENGTH).select("name", F.explode(_shortened(F.col("name"))).alias("short"))
             .join(index, "short").filter(single_edit(F.col("name"), F.col("known")))
             .select("name", "aircraft", F.lit("typo").alias("by")))
    found = texts.select("source", "text", F.explode("names").alias("name")).join(same.unionByName(typos), "name")
    of = lambda by: F.collect_set(F.when(F.col("by") == by, F.col("aircraft")))
    hits = found.groupBy("source", "text").agg(of("same").alias("same"), of("typo").alias("typo"))
    first = F.when(F.size("same") > 0, F.col("same")).otherwise(F.col("typo"))
    how = (F.when(F.coalesce(F.size(first), F.lit(0)) == 0, "unknown").when(F.size(first) > 1, "ambiguous")
           .when(F.size("same") > 0, "same").otherwise("typo"))
    return (texts.join(hits, ["source", "text"], "left").withColumn("how", how)
            .select("source", "text", "lines", "how", F.when(F.col("how").isin("same", "typo"), F.get(first, F.lit(0))).alias("aircraft")))
